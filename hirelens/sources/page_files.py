"""Loose HTML page files as input, for pages saved outside the capture store."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import schemas
from hirelens.session import shared_dir, ship_package

# One JSON line per file; a url can hold anything, so it is never read from a file's name.
LISTED = T.StructType([T.StructField("file", T.StringType()), *schemas.CAPTURES.fields[:-1]])
# Names or pages that a task passes on at once.
NAMES_AT_ONCE, PAGES_AT_ONCE = 10_000, 128


def find_files(spark: SparkSession, folder: str) -> DataFrame:
    """Name (``file``) and ``path`` of every file below a folder, listed by tasks level by level.

    Names never pass through the driver, so their number doesn't matter to it.
    """
    ship_package()
    shared_dir(spark)

    def look(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyarrow import fs

        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                inside = store.get_file_info(fs.FileSelector(path))
                for start in range(0, len(inside), NAMES_AT_ONCE):
                    part = inside[start : start + NAMES_AT_ONCE]
                    columns = [[i.base_name for i in part], [i.path for i in part], [i.type == fs.FileType.Directory for i in part]]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["file", "path", "is_folder"])

    from pyarrow import fs

    tasks = spark.sparkContext.defaultParallelism
    level, found = spark.createDataFrame([(fs.FileSystem.from_uri(folder)[1],)], "path string"), None
    while found is None or not level.isEmpty():
        inside = level.repartition(tasks, "path").mapInArrow(look, "file string, path string, is_folder boolean").checkpoint()
        files = inside.where("not is_folder").select("file", "path")
        found = files if found is None else found.unionByName(files)
        level = inside.where("is_folder").select("path")
    return found


def import_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Captures from a folder of UTF-8 HTML files and the list that says what each one is.

    ``folder/list`` holds JSON Lines with ``file`` (a name without folders, unique in the
    whole folder), ``run_id``, ``kind``, ``url``, ``attempt`` and ``captured_at`` (ISO 8601
    with offset). ``folder/pages`` holds the files, in subfolders or not. A file's text comes
    back unchanged; an empty one gives ''. Files that aren't listed are left out, and
    a listed name without a file counts as empty.

    Tasks find and open the files themselves, so ``folder`` must be an absolute path or an
    address that Arrow's file systems know, such as file, hdfs, s3 or gs.
    """
    listed = spark.read.schema(LISTED).json(f"{folder}/list")
    names = [f.name for f in LISTED.fields[1:]]

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyarrow import fs

        store, _ = fs.FileSystem.from_uri(f"{folder}/pages")

        def page(path: str | None) -> bytes:
            if path is None:
                return b""
            with store.open_input_stream(path, compression=None) as file:
                return file.read()

        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(start, PAGES_AT_ONCE)
                html = pa.array([page(p) for p in part["path"].to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*map(part.column, names), html], [*names, "html"])

    found = listed.join(find_files(spark, f"{folder}/pages"), "file", "left").select(*names, "path")
    schema = T.StructType([*LISTED.fields[1:], T.StructField("html", T.BinaryType())])
    return found.mapInArrow(read, schema).withColumn("html", F.col("html").cast("string"))
