"""Property tests: the header reader never raises, whatever the bytes."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pixelfold.functions.imagebytes import RECORD_FIELDS, extract_record
from tests import imagegen

VALID = imagegen.jpeg(4000, 3000, imagegen.full_exif())
VALID_BE = imagegen.jpeg(640, 480, imagegen.full_exif(little=False))


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=400))
def test_random_bytes_never_raise(data):
    assert len(extract_record(data)) == len(RECORD_FIELDS)
    assert len(extract_record(b"\xff\xd8" + data)) == len(RECORD_FIELDS)
    assert len(extract_record(b"\x89PNG\r\n\x1a\n" + data)) == len(RECORD_FIELDS)


@settings(max_examples=200, deadline=None)
@given(st.integers(min_value=0, max_value=len(VALID)))
def test_truncated_files_never_raise(n):
    record = dict(zip(RECORD_FIELDS, extract_record(VALID[:n])))
    if record["format"] is not None:
        assert (record["width"], record["height"]) == (4000, 3000)



@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=300),
    st.integers(min_value=1, max_value=3),
    st.integers(min_value=1, max_value=7),
)
def test_exact_rank_equals_one_window(spark, groups, prefix_len, parts):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from pixelfold.operators.ranking import exact_rank

    df = spark.createDataFrame(list(enumerate(groups)), "id long, g int").withColumn(
        "k", F.md5(F.col("id").cast("string"))
    )
    ranked = exact_rank(df.repartition(parts), ["g"], "k", ["id"], prefix_len=prefix_len)
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("k", "id")))
    assert ranked.join(want, ["g", "id"]).filter(F.col("_rank") != F.col("want")).count() == 0
    assert ranked.count() == len(groups)
