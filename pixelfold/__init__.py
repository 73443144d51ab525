"""Photo collection analytics on Spark.

- ``pixelfold.sources``: the file listing, the feature export and the catalog table;
- ``pixelfold.functions``: column expressions, the header/EXIF reader and pixel kernels;
- ``pixelfold.operators``: catalog extraction, reports, dataset preparation, metrics,
  image jobs, embeddings, the classifier and the batch upsert;
- ``pixelfold.plans``: ready-made queries taking ``(spark, tables_folder)``;
- ``pixelfold.streaming``: the streaming catalog, size-class counts and upload counts.
"""
