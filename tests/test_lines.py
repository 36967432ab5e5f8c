import os
import re

from pyspark.sql import functions as F

from ratingfx.plans.catalogue import load_deliveries
from ratingfx.sources.lines import (FILE_PARTS, PART, ingest_catalogue_lines, ingest_rating_lines,
                                    parse_catalogue_lines, parse_rating_lines, written_lines)
from ratingfx.sources.tables import read_text_files

LINES_SCHEMA = "file_name string, line_no bigint, value string"


def _lines(spark, values, name="f.dat"):
    return spark.createDataFrame([(name, i + 1, v) for i, v in enumerate(values)], LINES_SCHEMA)


def test_rating_lines(spark):
    # Invented lines covering each kind of damage seen in raw rating files.
    values = ["1::2::3.5::946684800", "", "   ", "userId::movieId::rating::timestamp",
              "1::2::x::946684800", " 3::4::4::946684800", "5::6::2::978307200\r",
              "7::8::1::946684800::extra", "9::10::4", "11::12::3::1.0e9", "13::14::::946684800",
              "15::16::6::946684800", "1::2::3.5::946684800"]
    got = {r.line_no: r for r in parse_rating_lines(_lines(spark, values)).collect()}
    assert set(got) == {1, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13}
    assert got[1].valid and got[1].rating == 3.5 and got[1].ts == 946684800
    assert got[13].valid
    assert not got[4].valid and got[4].user_id is None
    assert not got[5].valid and got[5].rating is None and got[5].user_id == 1
    assert got[6].valid and got[6].user_id == 3
    assert got[7].valid and got[7].ts == 978307200
    assert not got[8].valid and got[8].ts == 946684800
    assert not got[9].valid and got[9].ts is None
    assert not got[10].valid and got[10].ts is None
    assert not got[11].valid and got[11].rating is None
    assert not got[12].valid and got[12].rating == 6.0


def test_catalogue_lines(spark):
    # Invented catalogue lines: short, surplus field, open quote, bad id, blank.
    values = ["7::Short (1990)", "8::Extra (1990)::A::B", '9::"Open (1990)::X', "m417::T::G", "",
              "10::Plain (2000)::Comedy|Drama"]
    got = {r.line_no: r for r in parse_catalogue_lines(_lines(spark, values)).collect()}
    assert (got[1].item_id, got[1].title, got[1].genres, got[1].valid) == \
        (7, "Short (1990)", "", True)
    assert got[2].genres == "A::B"
    assert got[3].title == '"Open (1990)' and got[3].genres == "X"
    assert got[4].item_id is None and not got[4].valid
    assert (got[5].item_id, got[5].title, got[5].genres, got[5].valid) == (None, "", "", False)
    assert got[6].genres == "Comedy|Drama"


def test_rerun_adds_no_line_twice(spark, scratch):
    values = ["1::2::3::946684800", "x", "3::4::5::946684800"]
    lines = _lines(spark, values)
    table, quarantine = f"{scratch}/t", f"{scratch}/q"
    ingest_rating_lines(lines, table, quarantine)
    more = _lines(spark, values + ["5::6::1::946684800"])
    ingest_rating_lines(more, table, quarantine)
    assert spark.read.parquet(table).count() == 3
    assert spark.read.parquet(quarantine).count() == 1
    cat = _lines(spark, ["1::A (1999)::Drama", "m2::B::C"], "m.dat")
    ingest_catalogue_lines(cat, f"{scratch}/c", f"{scratch}/cq")
    ingest_catalogue_lines(cat, f"{scratch}/c", f"{scratch}/cq")
    assert spark.read.parquet(f"{scratch}/c").count() == 1
    assert spark.read.parquet(f"{scratch}/cq").collect()[0].value == "m2::B::C"


def test_ingest_skips_lines_already_written_for_the_batch_files(spark, scratch):
    schema = "file_name string, line_no bigint, value string"
    # Made-up raw lines from two files; the second run repeats file a.
    first = [("a.dat", 1, "1::2::3::946684800"), ("a.dat", 2, "1::x::3::946684800"),
             ("b.dat", 1, "5::6::4.5::946684800")]
    again = [("a.dat", 1, "1::2::3::946684800"), ("a.dat", 2, "1::x::3::946684800"),
             ("a.dat", 3, "2::2::4::946684800")]
    table, quarantine = f"{scratch}/t", f"{scratch}/q"
    ingest_rating_lines(spark.createDataFrame(first, schema), table, quarantine)
    ingest_rating_lines(spark.createDataFrame(again, schema), table, quarantine)
    valid = sorted((r.file_name, r.line_no) for r in spark.read.parquet(table).collect())
    invalid = sorted((r.file_name, r.line_no) for r in spark.read.parquet(quarantine).collect())
    assert valid == [("a.dat", 1), ("a.dat", 3), ("b.dat", 1)]
    assert invalid == [("a.dat", 2)]


def test_append_reads_only_the_parts_of_its_own_files(spark, scratch):
    table, quarantine = f"{scratch}/t", f"{scratch}/q"
    for n in range(12):
        ingest_rating_lines(_lines(spark, [f"{n}::2::3::946684800", "x"], f"file-{n}.dat"), table, quarantine)
    # A stop after the ledger was written, before any line of the file was.
    names = spark.createDataFrame([("late.dat",)], "file_name string").withColumn(
        PART, F.pmod(F.hash("file_name"), F.lit(FILE_PARTS)))
    names.write.mode("append").partitionBy(PART).parquet(f"{table}-files")
    ingest_rating_lines(_lines(spark, ["1::2::3::946684800"], "late.dat"), table, quarantine)
    assert spark.read.parquet(table).count() == 13 and spark.read.parquet(quarantine).count() == 12

    known = written_lines(spark, names.limit(0).union(names), [table, quarantine])
    assert [tuple(r)[1:] for r in known.collect()] == [("late.dat", 1)]
    number = names.first()[PART]
    plan = known.select("*")._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(rf"PartitionFilters: \[[^]]*{PART}#\d+ = {number}\)", plan)) == 2


def test_text_files_get_line_numbers_across_blocks(spark, scratch):
    # Made-up files; small blocks, so that several tasks read each.
    values = {"a b.dat": [f"{n}::{'y' * (n % 50)}" for n in range(3_000)], "é+1%.dat": ["", "one\rtwo", "", "end"],
              "empty.dat": []}
    os.makedirs(f"{scratch}/in")
    for name, lines in values.items():
        with open(f"{scratch}/in/{name}", "w", newline="") as out:
            out.write("".join(f"{v}{'\r\n' if k % 2 else '\n'}" for k, v in enumerate(lines)))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        lines = read_text_files(spark, f"{scratch}/in")
        assert lines.rdd.getNumPartitions() > 5
        got = sorted((r.file_name, r.line_no, r.value) for r in lines.collect())
    finally:
        spark.conf.set(key, before)
    assert got == sorted((name, k, v) for name, lines in values.items() for k, v in enumerate(lines, 1))


def test_files_delivered_again_add_nothing(spark, scratch):
    # Invented files: an invalid line, a repeated item, an item without a row.
    os.makedirs(f"{scratch}/r")
    os.makedirs(f"{scratch}/c")
    with open(f"{scratch}/r/one.dat", "w") as out:
        out.write("1::7::4::100\n\nbad\n1::9::2.5::101\n")
    with open(f"{scratch}/c/films.dat", "w") as out:
        out.write("m1::x::y\n7::First (1990)::Drama\n7::Second (1990)::War\n")
    expected = [("one.dat", 1, 1, 7, 4.0, 100, "First (1990)", "Drama"), ("one.dat", 4, 1, 9, 2.5, 101, None, None)]

    def delivered():
        found = load_deliveries(spark, f"{scratch}/r", f"{scratch}/c", f"{scratch}/tables")
        return sorted(tuple(r) for r in found.collect())

    assert delivered() == expected
    assert delivered() == expected
    with open(f"{scratch}/r/two.dat", "w") as out:
        out.write("3::7::1::5")
    assert delivered() == [*expected, ("two.dat", 1, 3, 7, 1.0, 5, "First (1990)", "Drama")]
    assert [tuple(r)[:2] for r in spark.read.parquet(f"{scratch}/tables/invalid-ratings").collect()] == [("one.dat", 3)]
