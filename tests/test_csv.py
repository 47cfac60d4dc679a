"""Tests for reading and writing CSV. All file contents, including malformed lines, are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from duebook.plans.landing import MalformedLineError, csv_payments_read, csv_quarantine
from duebook.schemas import DEBTORS, PAYMENTS, RAW_FEEDS
from duebook.sources import landing
from duebook.sources.csv_files import read_csv, read_raw_feed, write_csv
from duebook.sources.lakehouse import LANDED, QUARANTINE, Lakehouse
from tests.support.books import create_df, table, write_book
from tests.support.compare import assert_same_rows, rows, fetch_sql_rows, texts

PAYMENT_HEADER = "payment_id,account_id,payment_date,amount,payment_method"


@pytest.fixture
def tiny_splits(spark):
    """Return a session that divides even small files into many input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    session.conf.set("spark.sql.files.maxPartitionNum", "16")
    return session


@pytest.fixture(params=["small files", "large files"])
def reader(request, spark, tiny_splits):
    """Return a session with the default or a tiny split size, to cover small-file and large-file reads."""
    return spark if request.param == "small files" else tiny_splits


def test_round_trip_preserves_special_characters(spark, reader, tmp_path):
    edge_cases = [
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "\n\nP9,looks,like,a,whole,record\n" * 40,
        "dos\r\nlines",
        "cr\ronly",
        "back\\",
        "#hash",
        "\uffff 5% %25 %FF",
        "é\U0001f600",
    ]
    payments_df = create_df(
        spark,
        PAYMENTS,
        table("payment_id payment_method", *((text, text) for text in edge_cases * 30)),
    )
    write_csv(payments_df, str(tmp_path / "out"))
    assert_same_rows(
        read_csv(reader, str(tmp_path / "out"), PAYMENTS.schema), payments_df
    )


def test_matches_columns_by_name_and_keeps_unknown_columns(reader, tmp_path):
    (tmp_path / "p.csv").write_bytes(
        b'amount,my.note,payment_date\r\n1.50,007,NA\r\nnull,"",2026-06-01\r\n'
    )
    numbered_df = read_csv(
        reader, str(tmp_path / "p.csv"), PAYMENTS.schema, order_column="place"
    )
    df = numbered_df.orderBy("place").drop("place")
    assert df.dtypes == [
        ("amount", "decimal(18,2)"),
        ("my.note", "string"),
        ("payment_date", "date"),
    ]
    assert texts(df) == ["1.50 007 None", "None None 2026-06-01"]


def test_infers_types_when_no_schema_is_given(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "n,x,day,word,void\n1,2,2026-06-01,2026-06-31,\nNA,2.5,null,7,NA\n"
    )
    inferred_df = read_csv(spark, str(tmp_path / "t.csv"))
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]
    assert texts(inferred_df) == [
        "1 2.0 2026-06-01 2026-06-31 None",
        "None 2.5 None 7 None",
    ]


@pytest.mark.parametrize(
    ("second_file", "complaint"),
    [
        (
            f"{PAYMENT_HEADER}\nP2,A1,2026-06-01,lots,EFT\n",
            "Not a decimal.*amount.*lots",
        ),
        (f"{PAYMENT_HEADER}\nP2,A1,2026,5,EFT\n", "Not a date.*2026"),
        (f"{PAYMENT_HEADER}\nP2,A1,2026-06-01 junk,5,EFT\n", "Not a date.*junk"),
        (f"{PAYMENT_HEADER}\nP2,A1\n", "MALFORMED_RECORD"),
        (
            f'{PAYMENT_HEADER}\nP2,A1,2026-06-01,5,"EFT\nP3,A1,,,\n',
            "Record 1 of .*2.csv never closes",
        ),
        (
            f'{PAYMENT_HEADER}\nP2,"never closed,2026-06-01,5,EFT\nP3,A1,,,\n',
            "MALFORMED_RECORD",
        ),
        (
            "account_id,payment_id,payment_date,amount,payment_method\nA1,P2,,,\n",
            "header does not conform",
        ),
    ],
)
def test_read_raw_feed_fails_on_malformed_input(
    reader, tmp_path, second_file, complaint
):
    (tmp_path / "payments").mkdir()
    (tmp_path / "payments" / "1.csv").write_text(
        f"{PAYMENT_HEADER}\nP1,A1,2026-06-01,5,EFT\n"
    )
    (tmp_path / "payments" / "2.csv").write_text(second_file)
    with pytest.raises(Exception, match=complaint):
        read_raw_feed(reader, str(tmp_path), PAYMENTS).collect()


def test_read_raw_feed_fails_on_missing_columns(spark, tmp_path):
    (tmp_path / "payments.csv").write_text("payment_id,account_id,payment_date\n")
    with pytest.raises(ValueError, match="amount, payment_method"):
        read_raw_feed(spark, str(tmp_path), PAYMENTS)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_reads_unescaped_quotes_and_long_records_for_any_line_ending_or_split_size(
    reader, tmp_path, line_end
):
    notes = [
        'wants 32" TV',
        "line\n" * 120_000,
        *(f"note {number}" for number in range(200)),
    ]
    lines = ["kind,note", f"x,{notes[0]}", *(f'x,"{note}"' for note in notes[1:])]
    (tmp_path / "n.csv").write_bytes(line_end.join(lines).encode())
    numbered_df = read_csv(
        reader, str(tmp_path), DEBTORS.schema, order_column="src_order"
    )
    assert sorted(rows(numbered_df, "src_order", "note")) == list(
        enumerate(notes, start=1)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_parallel_read_of_single_file_matches_sequential_read(
    tiny_splits, tmp_path, line_end
):
    rng = random.Random(line_end)

    def make_field() -> str:
        content = "".join(
            rng.choices(
                ["a", "é", ",", '""', "\n", "\r\n", "\r"], k=rng.choice([1, 2, 5, 40])
            )
        )
        return rng.choice([f'"{content}"', f'"{content}"', "plain", '5" disk', ""])

    lines = [
        f"{make_field()},{make_field()},{make_field()}{line_end * rng.choice([1, 1, 2])}"
        for _ in range(600)
    ]
    text = f"a,b,c{line_end}" + "".join(lines)
    (tmp_path / "one file.csv").write_bytes(text.encode())
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    actual_df = read_csv(
        tiny_splits, str(tmp_path), DEBTORS.schema, order_column="src_order"
    )
    assert_same_rows(
        actual_df,
        [(*(v or None for v in record), n) for n, record in enumerate(records, 1)],
    )
    assert actual_df.select(F.spark_partition_id()).distinct().count() > 8


def test_avoids_shuffle_when_records_do_not_span_splits(tiny_splits, tmp_path, capsys):
    (tmp_path / "n.csv").write_text(
        'kind,note\nx,"two\nlines"\n' + 'x,"one line"\n' * 500
    )
    read_csv(
        tiny_splits, str(tmp_path), DEBTORS.schema, order_column="src_order"
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_unquoted_records_bypass_csv_parser(spark, tmp_path, monkeypatch):
    original_from_csv = F.from_csv

    def guarded_from_csv(record, **kwargs):
        is_plain = F.startswith(record, F.lit("plain"))
        return original_from_csv(
            F.coalesce(F.when(is_plain, F.raise_error("Parsed")), record), **kwargs
        )

    monkeypatch.setattr(F, "from_csv", guarded_from_csv)
    notes = [" padded ", "back\\", "#hash", "\uffff 5% %25 %FF", "é\t", ""]
    lines = [line for note in notes for line in (f"plain,{note}", f'quoted,"{note}"')]
    (tmp_path / "n.csv").write_text("\n".join(["kind,note", *lines]), encoding="utf-8")
    expected = [(kind, note or None) for note in notes for kind in ("plain", "quoted")]
    assert_same_rows(read_csv(spark, str(tmp_path), DEBTORS.schema), expected)


def test_reads_mixed_lf_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "n.csv").write_bytes(b"kind,note\nx,1\r\nx,2\n")
    assert_same_rows(
        read_csv(spark, str(tmp_path), DEBTORS.schema), [("x", "1"), ("x", "2")]
    )


def test_row_numbers_are_consecutive_across_gzip_empty_and_bom_files(spark, tmp_path):
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(b"kind,note\rx,1\rx,2\r"))
    (tmp_path / "2.csv").write_bytes(b"")
    (tmp_path / "3.csv").write_bytes(b"kind,note")
    (tmp_path / "4.csv").write_text("kind,note\rx,3", encoding="utf-8-sig")
    numbered_df = read_csv(
        spark, str(tmp_path), DEBTORS.schema, order_column="src_order"
    )
    assert_same_rows(numbered_df, [("x", str(number), number) for number in (1, 2, 3)])

    (tmp_path / "5.csv").write_bytes(b"kind,note\nx,4\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|header does not conform"):
        read_csv(spark, str(tmp_path), DEBTORS.schema).collect()


def test_source_order_follows_file_and_line_order(reader, tmp_path):
    (tmp_path / "debtors").mkdir()
    for name, numbers in {
        "a.csv": range(1, 20),
        "b.csv": range(20, 400),
        "c.csv": range(400, 500),
    }.items():
        lines = [
            "debtor_id,region,age_band,employment_status",
            *(f"{number},North,," for number in numbers),
        ]
        (tmp_path / "debtors" / name).write_text("\n".join(lines))
    debtors_df = read_raw_feed(reader, str(tmp_path), DEBTORS)
    expected = [(str(number), number) for number in range(1, 500)]
    assert_same_rows(debtors_df.select("debtor_id", "src_order"), expected)


def test_parses_landing_files_into_typed_records(tiny_splits, tmp_path):
    (tmp_path / "a.csv").write_text(
        "payment_id,amount\n\n" + "".join(f"P{line},{line}\n" for line in range(3, 300))
    )
    (tmp_path / "b.csv").write_text(
        'amount,remark,payment_id\n2,"late, again",P2\n"cut,,P3\n'
    )
    parsed_df = landing.parse_lines(
        landing.read_lines(tiny_splits, str(tmp_path), PAYMENTS.name)
    )
    records_df = landing.get_typed_records(parsed_df, PAYMENTS)
    assert sorted(rows(records_df, "line_no", "amount", "payment_id")) == [
        (line, line, f"P{line}") for line in range(2, 300)
    ]
    assert rows(records_df.filter(F.col("line_no") == 2), "other_columns") == [
        ({"remark": "late, again"},)
    ]
    assert rows(landing.get_malformed_lines(parsed_df), "line_no", "reason") == [
        (3, "bad_quoting")
    ]


def test_malformed_payment_lines_are_quarantined_or_raise(spark, tmp_path):
    lines = [PAYMENT_HEADER, "P1,A1,2026-06-01,-0.005,EFT", "P2,A1,2026-06-31,5,EFT"]
    book_dir = write_book(
        tmp_path,
        landing_lines=table(
            "file_name feed line_no line_text",
            *(("p.csv", "payments", *line) for line in enumerate(lines, 1)),
        ),
    )
    lakehouse = Lakehouse(spark)
    assert texts(csv_payments_read(spark, book_dir, lakehouse.root)) == [
        "p.csv 2 P1 A1 2026-06-01 -0.01 EFT"
    ]
    assert rows(lakehouse.read(QUARANTINE, "payment_lines"), "reason", "line_text") == [
        ("bad_date", lines[2])
    ]
    with pytest.raises(MalformedLineError, match="p.csv, line 3: bad_date"):
        csv_payments_read(spark, book_dir, fail_on_malformed=True)


def test_every_delivered_record_is_written_to_exactly_one_table(spark, hostile_book):
    lakehouse = Lakehouse(spark)
    tables = [csv_quarantine(spark, hostile_book, lakehouse.root)]
    tables += [
        lakehouse.read(LANDED, name)
        for name in ["unknown_feeds", *(feed.name for feed in RAW_FEEDS)]
    ]
    actual = [rows(df, "file_name", "line_no") for df in tables]
    assert all(actual)
    assert_same_rows(
        sum(actual, []),
        fetch_sql_rows(hostile_book, "SELECT file_name, line_no FROM landed_records"),
    )
