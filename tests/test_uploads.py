"""Upload files: CSV quirks, archives, header cleaning and quarantine."""

import datetime as dt
import io
import tracemalloc
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from windload.functions.headers import clean_header, clean_headers
from windload.sources import uploads as up

UPLOAD_SCHEMA = (
    "upload_id long, file_name string, turbine_id long, uploaded_at timestamp, content_type string, "
    "content string, archive binary"
)
AT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def test_clean_header_rule():
    assert clean_header("LV ActivePower (kW)") == "lv_activepower_kw"
    assert clean_header("Wind Direction (°)") == "wind_direction"
    assert clean_header("Date/Time") == "datetime"
    assert clean_header("Wind  Speed (m/s)") == "wind__speed_ms"
    assert clean_header("Vitesse\tVent") == "vitesse\tvent"
    assert clean_header("Température (°C)") == "température_c"
    assert clean_header("a__") == "a_"
    with pytest.raises(ValueError):
        clean_headers(["Wind Speed (m/s)", "Wind_Speed (m/s)"])
    with pytest.raises(ValueError):
        clean_headers(["(%)"])


def test_csv_records_quirks():
    text = '\ufeffa,"b c"\r\n1,"x, ""y""\nz"\r\n\r\n2,3\n4,"open'
    assert list(up.csv_records(text)) == [["a", "b c"], ["1", 'x, "y"\nz'], ["2", "3"]]


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members:
            z.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


GOOD = "Date/Time,LV ActivePower (kW),Wind Speed (m/s),Theoretical Power Curve (KWh),Wind Direction (°)\n"


def _uploads(spark):
    rows = [
        (1, "a.csv", 7, AT, "text/csv", GOOD + "01 03 2024 00:00,10.5,4.0,12.0,90\n01 03 2024 00:10,,x,1,2\n01 03 2024 00:20,1\n", None),
        (2, "b.zip", 7, AT, "application/zip", None,
         _zip([("d1.csv", "\ufeff" + GOOD.replace("Date/Time", '"Date/Time"') + "02 03 2024 00:00,1,2,3,4\r\n"),
               ("d2.csv", "Date/Time,Wind Speed (m/s),Wind_Speed (m/s),LV ActivePower (kW),Theoretical Power Curve (KWh),Wind Direction (°)\n01 03 2024 00:00,1,1,1,1,1\n")])),
        (3, "c.csv", 8, AT, "text/csv", "Date/Time,Wind  Speed (m/s),LV ActivePower (kW),Theoretical Power Curve (KWh),Wind Direction (°)\n01 03 2024 00:00,1,1,1,1\n", None),
        # Made-up corrupt archive bytes.
        (4, "d.zip", 8, AT, "application/zip", None, b"PK\x03\x04 not a zip"),
    ]
    return spark.createDataFrame(rows, UPLOAD_SCHEMA)


def test_rows_and_quarantine(spark):
    records = up.upload_records(_uploads(spark))
    layout = up.member_layout(records)
    rows = up.upload_rows(records, layout).orderBy("upload_id", "row_no").collect()
    assert [(r.upload_id, r.member, r.row_no) for r in rows] == [(1, None, 1), (1, None, 2), (2, "d1.csv", 1)]
    assert rows[0].lv_activepower_kw == 10.5 and rows[0].datetime == "01 03 2024 00:00"
    assert rows[1].lv_activepower_kw is None and rows[1].wind_speed_ms is None and rows[1].wind_direction == 2.0
    rejected = {(r.upload_id, r.member): r.reason for r in up.rejected_members(layout, records).collect()}
    assert rejected[(4, None)] == "unreadable_file"
    assert rejected[(2, "d2.csv")] == "repeated_column"
    assert rejected[(3, None)].startswith("missing_column")


def test_csv_text_with_stray_and_unclosed_quotes():
    assert list(up.csv_records('a,b\n5" pipe,1\n2,3\n')) == [["a", "b"], ['5" pipe', "1"], ["2", "3"]]
    long = "x" * 300_000
    assert list(up.csv_records(f'a,b\n1,2\n3,"{long}\n4,5')) == [["a", "b"], ["1", "2"]]
    assert list(up.csv_records("")) == [] == list(up.csv_records("\n\n"))


def test_bad_members_leave_good_ones(spark):
    """Deliberately damaged, encrypted and empty members stand beside good ones."""
    row = GOOD + "02 03 2024 00:00,1,2,3,4\n"
    content = bytearray(_zip([("good.csv", row), ("bad.csv", row * 3), ("empty.csv", "")]))
    with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
        at = z.getinfo("bad.csv").header_offset
    content[at + 30 + len("bad.csv") + 20] ^= 255
    secret = bytearray(_zip([("secret.csv", row), ("open.csv", row)]))
    secret[6] |= 1
    secret[secret.index(b"PK\x01\x02") + 8] |= 1
    uploads = spark.createDataFrame(
        [(1, "a.zip", 7, AT, "z", None, bytes(content)), (2, "b.zip", 7, AT, "z", None, bytes(secret)), (3, "c.csv", 7, AT, "t", None, None),
         (4, "d.csv", 7, AT, "t", row, None)], UPLOAD_SCHEMA)
    records = up.upload_records(uploads)
    layout = up.member_layout(records)
    assert sorted((r.upload_id, r.member or "") for r in up.upload_rows(records, layout).collect()) == [(1, "good.csv"), (2, "open.csv"), (4, "")]
    assert {(r.upload_id, r.member): r.reason for r in up.rejected_members(layout, records).collect()} == {
        (1, "bad.csv"): "damaged_member", (1, "empty.csv"): "empty_member", (2, "secret.csv"): "encrypted_member", (3, None): "unreadable_file",
    }


def test_both_header_rules_agree(spark):
    names = ["Te\u0301mp (°C)", "Fläche m²", "a\tb_", "tail_\n", "x__", "Wind-Speed", "ａＢ‿c", "٣ Σ", "½ (kW)", " lead"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = [r.c for r in df.select("i", up.clean_header_col(df.n).alias("c")).orderBy("i").collect()]
    assert got == [clean_header(n) for n in names]


def test_header_names(spark):
    names = up.header_names(up.upload_records(_uploads(spark)))
    dup = names.where("upload_id = 2 and member = 'd2.csv' and is_duplicate").collect()
    assert sorted(r.position for r in dup) == [2, 3]
    first = names.where("upload_id = 2 and member = 'd1.csv' and position = 1").first()
    assert first.raw_name == "Date/Time" and first.clean_name == "datetime"


def test_inferred_types(spark):
    records = up.upload_records(_uploads(spark))
    types = up.infer_column_types(records, up.member_layout(records))
    got = {(r.upload_id, r.member, r.name): r.inferred_type for r in types.collect()}
    assert got[(2, "d1.csv", "datetime")] == "string"
    assert got[(2, "d1.csv", "lv_activepower_kw")] == "int"


def test_landed_zip_and_csv_files(spark, scratch):
    import os

    from windload.sources.files import normalize_headers, scan_csv, scan_zipped_csv

    with open(os.path.join(scratch, "a.zip"), "wb") as f:
        f.write(_zip([("m1.csv", GOOD + "01 03 2024 00:00,1,2,3,4\n"), ("m2.csv", GOOD + "02 03 2024 00:00,5,6,7,8\n")]))
    with open(os.path.join(scratch, "b.csv"), "w", encoding="utf-8") as f:
        f.write(GOOD + '03 03 2024 00:00,9,10,11,12\n')
    rows = scan_zipped_csv(spark, os.path.join(scratch, "*.*"))
    assert sorted(r.lv_activepower_kw for r in rows.collect()) == [1.0, 5.0, 9.0]
    plain = normalize_headers(scan_csv(spark, os.path.join(scratch, "b.csv")))
    assert plain.columns == ["datetime", "lv_activepower_kw", "wind_speed_ms", "theoretical_power_curve_kwh", "wind_direction"]
    assert dict(plain.dtypes)["lv_activepower_kw"] == "int"


def test_member_larger_than_the_memory_it_takes():
    n, field = 60_000, "x" * 1000
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive, archive.open("big.csv", "w") as member:
        member.write("\ufeffname,value\r\n".encode())
        for i in range(n):
            member.write(f"{field},{i}\r\n".encode())
    upload = pd.DataFrame([(1, 1, None, None, packed.getvalue())], columns=["upload_id", "turbine_id", "uploaded_at", "content", "archive"])
    tracemalloc.start()
    try:
        rows, last = 0, None
        for part in up._records(iter([upload])):
            rows += len(part)
            last = part.fields.iloc[-1] if len(part) else last
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == n + 1 and last == [field, str(n - 1)]
    assert peak < n * len(field) / 2


def test_uploads_of_one_file_are_unpacked_by_several_tasks(spark):
    uploads = spark.range(40).coalesce(1).selectExpr(
        "id AS upload_id", "id AS turbine_id", "timestamp_seconds(id) AS uploaded_at", "'a,b\n1,2\n' AS content", "cast(null AS binary) AS archive"
    )
    records = up.upload_records(uploads)
    assert records.count() == 80 and records.select(F.spark_partition_id()).distinct().count() > 1
