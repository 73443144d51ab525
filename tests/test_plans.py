"""Physical-plan checks: pruned columns, pushed filters, no Python where none is needed."""

import contextlib
import io
import re

import pytest

from pixelfold.plans import catalog_queries as cq
from pixelfold.plans import dataset_queries as dq
from pixelfold.plans import image_queries as iq
from tests.conftest import data


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def read_schemas(text: str) -> list:
    return [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]


@pytest.fixture(scope="module")
def base():
    return data("sf0.01")


@pytest.mark.parametrize("query", [cq.photo_file_names, cq.folder_inventory, dq.verify_labelled_images])
def test_listing_only_jobs_never_read_file_bytes(spark, base, query):
    text = plan_text(query(spark, base))
    schemas = read_schemas(text)
    assert schemas and all("content" not in s for s in schemas), schemas


@pytest.mark.parametrize(
    "query",
    [
        cq.size_category_counts,
        cq.resolution_histogram,
        cq.device_profile,
        cq.capture_hours,
        cq.photos_per_year,
        cq.geo_hotspots,
        cq.missing_metadata_counts,
    ],
)
def test_catalog_reports_run_no_python(spark, base, query):
    text = plan_text(query(spark, base))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text
    assert all("content" not in s for s in read_schemas(text))


def test_label_and_prefix_filters_reach_the_scan(spark, base):
    text = plan_text(dq.verify_labelled_images(spark, base))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("StringStartsWith(path" in line for line in pushed)
    assert any("In(semantic_bucket" in line for line in pushed)


def test_first_names_are_limited_before_the_shuffle(spark, base):
    text = plan_text(cq.folder_inventory(spark, base))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("query", [cq.scan_image_files, dq.attach_images_to_labels, iq.eval_image_transform])
def test_file_bytes_are_shuffled_once_and_never_sorted(spark, base, query):
    blocks = re.findall(r"^\(\d+\) (\w+).*?\n((?:.+\n)*)", plan_text(query(spark, base)), re.M)
    kinds = [name for name, details in blocks if re.search(r"^(Input|Left|Right).*\bcontent#", details, re.M)]
    kinds = [name for name in kinds if name in ("Exchange", "Sort", "SortAggregate", "SortMergeJoin", "Window")]
    assert kinds == ["Exchange"]


def test_the_split_is_chosen_before_images_are_decoded(spark, base):
    text = plan_text(iq.eval_image_transform(spark, base))
    tree = text[: text.index("\n(1) ")]
    after_decoding = tree[: tree.rindex("MapInArrow")]
    assert "MapInArrow" in after_decoding and "Filter" not in after_decoding
