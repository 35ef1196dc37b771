"""Manually uploaded CSV exports, plain or zipped, read on the executors.

Only the unpacking and CSV tokenising of each landed file run in Python, one
file at a time inside mapInPandas; header cleaning, validation, binding of
columns by name and quarantine are Spark expressions over the records.
"""

from __future__ import annotations

import csv
import io
import itertools
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator
from typing import TextIO

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windload.session import spread
from windload.spec import UPLOAD_COLUMNS

# The per-file code is shipped with each task, so executors need no copy of
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = (
    "upload_id long, turbine_id long, uploaded_at timestamp, member string, "
    "record_no int, fields array<string>, fault string"
)
ROWS_AT_ONCE = 5000
UNPACKED_AT_ONCE = 1 << 20

# Header cleaning as a Spark expression: space to underscore, lower case,
# delete what is neither a word character nor whitespace, strip one trailing
# underscore.
_NOT_WORD_OR_SPACE = r"(?U)[^\p{L}\p{N}_\s]"


def clean_header_col(name: Column) -> Column:
    step = F.regexp_replace(F.lower(F.regexp_replace(name, " ", "_")), _NOT_WORD_OR_SPACE, "")
    return F.regexp_replace(step, r"_\z", "")


def csv_records(text: str | TextIO) -> Iterator[list[str]]:
    """CSV records of a text or of an open text file, which is read line by line: quotes, doubled quotes and line breaks inside
    quotes; CR LF ends a line like LF. A leading byte-order mark is dropped, blank
    lines are skipped and a last record left inside an unclosed quote is dropped."""
    csv.field_size_limit(sys.maxsize)
    # A last line of its own tells whether the text ended inside a quote: it is
    # then read as part of the record before it.
    end = "end of file"
    lines = io.StringIO(text, newline="") if isinstance(text, str) else text
    lines = itertools.chain([next(lines, "").removeprefix("\ufeff")], lines, ["\n", end])
    previous = None
    for record in csv.reader(lines):
        if previous:
            yield previous
        previous = record
    if previous and previous != [end]:
        return


def _members(content: str | None, archive: bytes | None) -> Iterator[tuple[str | None, str | TextIO | None, str | None]]:
    """(member, text, fault) of a plain file or of each file in an archive; text or fault is null.

    A member's text is an open file, to be read before the next member is asked
    for. So members may be larger than memory. Each is unpacked twice: its
    checksum, which comes last, decides whether any of it counts.
    """
    if content is not None:
        yield None, content, None
        return
    if archive is None:
        yield None, None, "unreadable_file"
        return
    try:
        opened = zipfile.ZipFile(io.BytesIO(archive))
    except (zipfile.BadZipFile, ValueError, OSError):
        yield None, None, "unreadable_file"
        return
    with opened:
        members = [info for info in opened.infolist() if not info.is_dir()]
        if not members:
            yield None, None, "unreadable_file"
        for info in members:
            if info.flag_bits & 1:
                yield info.filename, None, "encrypted_member"
                continue
            try:
                with opened.open(info) as member:
                    while member.read(UNPACKED_AT_ONCE):
                        pass
            except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, ValueError, RuntimeError, NotImplementedError):
                yield info.filename, None, "damaged_member"
            else:
                with io.TextIOWrapper(opened.open(info), "utf-8", errors="replace", newline="") as text:
                    yield info.filename, text, None


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["upload_id", "turbine_id", "uploaded_at", "member", "record_no", "fields", "fault"]
    for pdf in batches:
        rows = []
        for up in pdf.itertuples(index=False):
            archive = up.archive if isinstance(up.archive, (bytes, bytearray)) else None
            content = up.content if isinstance(up.content, str) else None
            for member, text, fault in _members(content, archive):
                n = 0
                for rec in csv_records(text or ""):
                    rows.append((up.upload_id, up.turbine_id, up.uploaded_at, member, n, rec, None))
                    n += 1
                    if len(rows) >= ROWS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                if not n:
                    rows.append((up.upload_id, up.turbine_id, up.uploaded_at, member, -1, None, fault or "empty_member"))
        yield pd.DataFrame(rows, columns=columns)


def upload_records(uploads: DataFrame) -> DataFrame:
    """One row per CSV record of every upload and archive member; record 0 is the header.

    A member without records has one row with record_no -1 and its fault. Uploads are dealt over all tasks first."""
    src = spread(uploads.select("upload_id", "turbine_id", "uploaded_at", "content", "archive"))
    return src.mapInPandas(_records, RECORD_SCHEMA).withColumn("_mkey", _member_key())


def _member_key() -> Column:
    """Join key of a member; a plain CSV file has a null member name."""
    return F.coalesce(F.col("member"), F.lit(""))


def header_names(records: DataFrame) -> DataFrame:
    """Each header field before and after cleaning, flagging collisions and empty names."""
    head = records.where(F.col("record_no") == 0).select(
        "upload_id", "member", F.posexplode("fields").alias("pos", "raw_name")
    )
    head = head.withColumn("clean_name", clean_header_col(F.col("raw_name")))
    w = Window.partitionBy("upload_id", "member", "clean_name")
    return head.select(
        "upload_id", "member",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name", "clean_name",
        (F.count(F.lit(1)).over(w) > 1).alias("is_duplicate"),
        (F.length("clean_name") == 0).alias("is_empty"),
    )


def member_layout(records: DataFrame, required=UPLOAD_COLUMNS) -> DataFrame:
    """Per member: the cleaned header, the 1-based position of each required column
    and the reason it is rejected (missing column, repeated name), or null."""
    head = records.where(F.col("record_no") == 0).select(
        "upload_id", "member", "_mkey", F.transform("fields", clean_header_col).alias("names")
    )
    missing = F.filter(F.array(*[F.lit(c) for c in required]), lambda c: ~F.array_contains(F.col("names"), c))
    reason = (
        F.when(F.size(F.array_distinct("names")) < F.size("names"), F.lit("repeated_column"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing_column:"), F.array_join(missing, ",")))
    )
    return head.select(
        "upload_id", "member", "_mkey", "names",
        *[F.array_position("names", c).cast("int").alias(f"_pos_{c}") for c in required],
        F.size("names").alias("n_fields"),
        reason.alias("reason"),
    )


_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _number(field: Column) -> Column:
    return F.when(field.rlike(_NUMBER), F.trim(field).try_cast("double"))


def upload_rows(records: DataFrame, layout: DataFrame, required=UPLOAD_COLUMNS) -> DataFrame:
    """Data records of accepted members bound to the required columns by name.

    Records with fewer fields than the header are dropped; empty or
    non-numeric measures are null; datetime stays text. row_no numbers the
    kept records of a member from 1.
    """
    ok = layout.where(F.col("reason").isNull()).drop("member")
    data = records.where(F.col("record_no") > 0).join(ok, ["upload_id", "_mkey"])
    data = data.where(F.size("fields") >= F.col("n_fields"))
    cols = []
    for c in required:
        field = F.element_at("fields", F.col(f"_pos_{c}"))
        cols.append(field.alias(c) if c == "datetime" else _number(field).alias(c))
    w = Window.partitionBy("upload_id", "member").orderBy("record_no")
    return data.select(
        "upload_id", "member", F.row_number().over(w).cast("int").alias("row_no"),
        "turbine_id", "uploaded_at", *cols,
    )


def rejected_members(layout: DataFrame, records: DataFrame) -> DataFrame:
    """Members quarantined with their reason: an unusable header, or no record that can be read."""
    bad = layout.where(F.col("reason").isNotNull()).select("upload_id", "member", "reason")
    return bad.unionByName(
        records.where(F.col("fault").isNotNull()).select("upload_id", "member", F.col("fault").alias("reason"))
    )


def infer_column_types(records: DataFrame, layout: DataFrame) -> DataFrame:
    """Column types of each member inferred from its values, as a CSV reader with
    schema inference would: int, bigint, double, boolean, timestamp or string.

    Every field of every data record is examined, keyed by (member, position),
    so the work spreads over tasks.
    """
    cells = records.where(F.col("record_no") > 0).select(
        "upload_id", "_mkey", F.posexplode("fields").alias("pos", "v")
    ).where(F.length(F.trim("v")) > 0)
    t = F.trim("v")
    stats = cells.groupBy("upload_id", "_mkey", "pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(t.try_cast("int").isNotNull()).alias("n_int"),
        F.count_if(t.try_cast("bigint").isNotNull()).alias("n_long"),
        F.count_if(t.try_cast("double").isNotNull()).alias("n_double"),
        F.count_if(F.lower(t).isin("true", "false")).alias("n_bool"),
        F.count_if(F.try_to_timestamp(t).isNotNull()).alias("n_ts"),
    )
    kind = (
        F.when(F.col("n_int") == F.col("n"), "int")
        .when(F.col("n_long") == F.col("n"), "bigint")
        .when(F.col("n_double") == F.col("n"), "double")
        .when(F.col("n_bool") == F.col("n"), "boolean")
        .when(F.col("n_ts") == F.col("n"), "timestamp")
        .otherwise("string")
    )
    names = layout.select("upload_id", "member", "_mkey", F.posexplode("names").alias("pos", "name"))
    return (
        names.join(stats, ["upload_id", "_mkey", "pos"], "left")
        .select(
            "upload_id", "member", (F.col("pos") + 1).cast("int").alias("position"), "name",
            F.coalesce(kind, F.lit("string")).alias("inferred_type"),
            F.coalesce("n", F.lit(0)).alias("n_values"),
        )
    )
