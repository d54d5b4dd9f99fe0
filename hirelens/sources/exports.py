"""Archived per-keyword JSON exports: validation, loading and file names."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import schemas
from hirelens.session import ship_package

# Last path segment of an export: job-run-{YYYYMMDD}-{keyword}.json
EXPORT_NAME_PATTERN = r"^job-run-([0-9]{8})-(.*)\.json$"
JSON_SPACE = re.compile("[ \\t\\n\\r]*")
ENTRY = T.StructType([T.StructField("key", T.StringType()), *schemas.RECORD.fields])
EXPORT_READ = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("records", T.ArrayType(ENTRY)),
    ]
)


def name_parts(path: Column) -> tuple[Column, Column]:
    """``run_date`` and raw ``keyword`` from an export's file name; nulls when it does not match."""
    name = F.substring_index(path, "/", -1)
    matches = name.rlike(EXPORT_NAME_PATTERN)
    digits = F.regexp_extract(name, EXPORT_NAME_PATTERN, 1)
    run_date = F.when(matches, F.to_date(F.try_to_timestamp(digits, F.lit("yyyyMMdd"))))
    keyword = F.when(matches, F.regexp_extract(name, EXPORT_NAME_PATTERN, 2))
    return run_date, keyword


def parse_date(text: Column) -> Column:
    """A 'YYYY-MM-DD' text as a date; null when missing or not such a date."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    )


def _text(value) -> str | None:
    """A record's value as text: strings as they are, other JSON values in JSON."""
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    # Half of a surrogate pair can be escaped in JSON, but not stored.
    return text.encode("utf-8", "replace").decode()


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def read_body(body: str) -> tuple[str, list[dict]]:
    """Status of an export's text and its top-level entries.

    'null' for the value null, 'empty' for an object without entries, 'invalid' for
    text that is no JSON by the standard or no object, else 'ok'. Of equal keys
    the last counts. A value that is no object is an entry without fields.
    """
    try:
        value = json.loads(body, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return "invalid", []
    if value is None:
        return "null", []
    if not isinstance(value, dict):
        return "invalid", []
    entries = [_entry(key, r) for key, r in value.items()]
    return ("ok" if entries else "empty"), entries


def _entry(key: str, record) -> dict:
    fields = {f: _text(record.get(f)) if isinstance(record, dict) else None for f in schemas.RECORD_FIELDS}
    return {"key": _text(key)} | fields


def complete_entries(body: str) -> list[dict]:
    """Entries of a damaged export that are complete objects before its first error or its end.

    Keys must be whole numbers of up to 18 digits; of equal numbers the last counts.
    """
    decoder, found = json.JSONDecoder(parse_constant=_refuse), {}
    at = JSON_SPACE.match(body).end()
    opening = "{"
    try:
        while body[at : at + 1] == opening:
            at = JSON_SPACE.match(body, at + 1).end()
            if body[at : at + 1] != '"':
                break
            key, at = decoder.raw_decode(body, at)
            at = JSON_SPACE.match(body, at).end()
            if body[at : at + 1] != ":":
                break
            value, at = decoder.raw_decode(body, JSON_SPACE.match(body, at + 1).end())
            if isinstance(value, dict) and re.fullmatch("[0-9]{1,18}", key):
                found[int(key)] = value
            at, opening = JSON_SPACE.match(body, at).end(), ","
    except (ValueError, RecursionError):
        pass
    return [_entry(str(idx), record) for idx, record in found.items()]


def salvage_records(validated: DataFrame) -> DataFrame:
    """``validated`` exports that are damaged, with the ``records`` that can still be read."""
    ship_package()

    def salvage(bodies):
        import pyarrow as pa

        entry = pa.struct([(name, pa.string()) for name in ENTRY.names])
        return pa.array([complete_entries(b or "") for b in bodies.to_pylist()], pa.list_(entry))

    damaged = validated.where(F.col("status") == "invalid")
    return damaged.withColumn("records", F.arrow_udf(salvage, T.ArrayType(ENTRY))(F.col("body")))


def validate_exports(files: DataFrame) -> DataFrame:
    """Per file: status null, empty, invalid or ok; record count; date and keyword from the name.

    Adds ``records``, the parsed entries, for loading; there are none unless the status is ok.
    """
    ship_package()

    def run(batches):
        import pandas as pd

        for pdf in batches:
            status, records = zip(*map(read_body, pdf["body"])) if len(pdf) else ((), ())
            yield pd.DataFrame({"path": pdf["path"].to_list(), "body": pdf["body"].to_list(), "status": status, "records": records})

    run_date, keyword = name_parts(F.col("path"))
    read = files.select("path", "body").mapInPandas(run, EXPORT_READ)
    return read.select(
        "path",
        "status",
        F.size("records").cast("long").alias("n_records"),
        run_date.alias("run_date"),
        keyword.alias("keyword"),
        "records",
        "body",
    )


def explode_records(validated: DataFrame) -> DataFrame:
    """One posting row per entry of each valid export; missing keys become nulls."""
    rows = validated.select("path", "run_date", "keyword", F.explode("records").alias("r"))
    return rows.select(
        "path",
        "run_date",
        "keyword",
        F.col("r.key").try_cast("long").alias("idx"),
        F.col("r.job_id").alias("job_id"),
        parse_date(F.col("r.date_logged")).alias("date_logged"),
        *[F.col(f"r.{c}").alias(c) for c in schemas.REPORT_COLUMNS if c not in ("job_id", "date_logged")],
    )


def quarantine_invalid(validated: DataFrame, path: str) -> None:
    """Writes the files that are not valid JSON objects, as they were stored, to ``path``."""
    bad = validated.where(F.col("status") == "invalid").select("path", "body")
    bad.write.mode("append").parquet(path)
