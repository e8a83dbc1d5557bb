"""CSV parsing of export lines, running sums and the CSV writer round trip."""

from pyspark.sql import functions as F

from conftest import SF
from firmlens.operators.csv_records import assemble_records, parse_header_records, parse_typed_lines
from firmlens.operators.sequences import running_sums, running_switch
from firmlens.plans.csv_files import export_roundtrip
from firmlens.schema import CANONICAL_COLUMNS, LINES_SCHEMA
from firmlens.session import work_dir

HEADER = ",".join(CANONICAL_COLUMNS)


def lines_df(spark, files):
    rows = [(f, i + 1, line) for f, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_running_sums_match_brute_force(spark):
    rows = [("a", i, i % 3) for i in range(1, 40)] + [("b", i * 2, 1) for i in range(1, 9)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = {
        (r.g, r.o): (r.v_cum, r.v_ex)
        for r in running_sums(
            running_sums(df, "g", "o", ["v"], inclusive=True, block_size=4), "g", "o", ["v"],
            inclusive=False, block_size=5, suffix="_ex",
        ).collect()
    }
    for g in ("a", "b"):
        seq = sorted((o, v) for gg, o, v in rows if gg == g)
        total = 0
        for o, v in seq:
            assert got[(g, o)] == (total + v, total)
            total += v


def test_multiline_records_and_quoting(spark):
    # Invented export lines for the test.
    body = [
        HEADER,
        'Acme,"2020-01-01","a ""quoted"", title",Current,,4,,,,,,,v,o,x,"line one',
        'line two, still inside",pros,cons\r',
        "",
        "Short,2020-02-02",
        "Long,d,j,c,l,1,2,3,4,5,1,2,v,o,x,h,p,c,EXTRA",
    ]
    df = lines_df(spark, {"exports/raw-00001.csv": body})
    recs = parse_header_records(df).orderBy("record_no").collect()
    assert [r.record_no for r in recs] == [1, 2, 3]
    first = recs[0]
    assert first.firm == "Acme" and first.job_title == 'a "quoted", title'
    assert first.location is None and first.overall_rating == "4"
    assert first.headline == "line one\nline two, still inside"
    assert first.cons == "cons"
    assert recs[1].firm == "Short" and recs[1].job_title is None
    assert recs[2].cons == "c"
    kept = parse_header_records(df, skip_long=True).collect()
    assert sorted(r.record_no for r in kept) == [1, 2]


def test_quoted_empty_is_empty_string(spark):
    df = lines_df(spark, {"x/raw-1.csv": [HEADER, 'A,"",,NULL']})
    r = parse_header_records(df).first()
    assert r.date_review == "" and r.job_title is None and r.current == "NULL"


def test_assemble_counts_blank_lines_out(spark):
    df = lines_df(spark, {"x/raw-1.csv": ["h", "", "a", "", "b"]})
    recs = assemble_records(df).filter(F.col("text") != "").orderBy("nonblank_seq").collect()
    assert [(r.nonblank_seq, r.text) for r in recs] == [(1, "h"), (2, "a"), (3, "b")]


def test_typed_lines_bind_by_position(spark):
    line = 'Firm,2020-01-01,Job,Cur,NULL,4.0,NULL,nan,3.0,inf,2.0,1.0,v,o,x,"say ""hi""",p,c,extra'
    df = lines_df(spark, {"e/clean-1.csv": [line, "", "Only,2020-01-02\r", 'Q,"NULL",""']})
    rows = parse_typed_lines(df).orderBy("line_no").collect()
    assert len(rows) == 3
    assert rows[2].date_review is None and rows[2].job_title is None
    r = rows[0]
    assert r.location is None and r.overall_rating == 4.0 and r.work_life_balance is None
    assert r.culture_values is None and r.diversity_inclusion == 3.0 and r.career_opp is None
    assert r.comp_benefits == 2.0 and r.senior_mgmt == 1.0
    assert r.headline == 'say "hi"' and r.cons == "c"
    assert rows[1].date_review == "2020-01-02" and rows[1].cons is None


def test_csv_export_round_trip(spark):
    reviews = spark.read.parquet(f"{SF}/review_store.parquet")
    odd = spark.createDataFrame(
        [("  spaced  ", "", None, 'q"uote', "multi\nline\r\nbreaks", float("nan"))],
        "firm string, date_review string, job_title string, current string, pros string, "
        "overall_rating double",
    )
    extra = odd.select(
        *[F.col(c) if c in odd.columns else F.lit(None).cast(reviews.schema[c].dataType).alias(c)
          for c in CANONICAL_COLUMNS]
    )
    table = reviews.unionByName(extra)
    back = export_roundtrip(table, work_dir(spark, "roundtrip-test"))
    expected = table.withColumn(
        "location", F.when(F.col("location") != "NULL", F.col("location"))
    )
    assert back.count() == table.count()
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0


def test_fields_agree_with_the_csv_module(spark):
    import csv

    # Made-up records: empty first field, quoted and unquoted empties, doubled and stray quotes, a very long field.
    long_text = "a ""b"" ".replace('"', '""') * 20000
    records = [
        ",a,b", "a,,b", 'a,"",b', '"x ""y"" z",1,2', '"a,b",c', "only", f'"{long_text}",end', 'A,5" screen,z',
    ]
    got = {r.line_no: r for r in parse_typed_lines(lines_df(spark, {"exports/clean-1.csv": records})).collect()}
    for i, text in enumerate(records, 1):
        fields = next(csv.reader([text]))
        for name, value in zip(CANONICAL_COLUMNS[:3], fields):
            assert got[i][name] == (value or None), (text[:40], name)
    body = [HEADER, ",a,b", 'x,"",z', f'"{long_text}",end', "s"]
    rows = parse_header_records(lines_df(spark, {"exports/raw-1.csv": body}), skip_long=True).orderBy("record_no").collect()
    second = [r[CANONICAL_COLUMNS[1]] for r in rows]
    assert [r.firm for r in rows] == [None, "x", next(csv.reader([body[3]]))[0], "s"]
    assert second == ["a", "", "end", None]


def test_stray_quotes_cost_no_record(spark):
    import csv
    import io
    import random

    # Made-up files: random quotes, commas and breaks, so that quotes open, close and stray anywhere.
    rng = random.Random(11)
    pieces = ['"', '"', '""', ",", ",", "a", "b c", '5" screen', "", "x"]
    files = {
        f"exports/raw-{i}.csv": [HEADER]
        + ["".join(rng.choices(pieces, k=rng.randint(0, 9))) for _ in range(rng.randint(1, 40))]
        for i in range(60)
    }
    files["exports/raw-x.csv"] = [HEADER, 'A,5" screen,x', "B,c,d", 'E,"open ""f"" x', 'g" tail,h', "I"]
    expected = {}
    for name, file_lines in files.items():
        records = [r for r in csv.reader(io.StringIO("\n".join(file_lines))) if r]
        for i, record in enumerate(records[1:], 1):
            padded = (record + [""] * 18)[:18]
            expected[(name, i)] = tuple(padded)
    got = {
        (r.file_name, r.record_no): tuple(r[c] or "" for c in CANONICAL_COLUMNS)
        for r in parse_header_records(lines_df(spark, files)).collect()
    }
    assert got == expected


def test_running_switch_matches_a_loop(spark):
    import random

    rng = random.Random(3)
    rows = [(g, i, rng.random() < 0.4, rng.random() < 0.6) for g in ("a", "b", None) for i in range(90)]
    df = spark.createDataFrame(rows, "g string, o long, off boolean, on boolean")
    out = running_switch(df, "g", "o", F.col("off"), F.col("on"), "state", block_size=7)
    got = {(r.g, r.o): r.state for r in out.collect()}
    for g in ("a", "b", None):
        state = False
        for _, i, off, on in (r for r in rows if r[0] == g):
            assert got[(g, i)] == state
            state = on if state else off


def test_header_may_have_any_number_of_columns(spark):
    header = ",".join([f"x{i}" for i in range(200)] + ["firm"])
    body = [header, ",".join(["v"] * 200 + ["Acme"])]
    assert parse_header_records(lines_df(spark, {"e/raw-1.csv": body})).first().firm == "Acme"


def test_integers_beyond_a_bigint_stay_text(spark):
    from firmlens.plans.csv_files import infer_column_types

    df = spark.createDataFrame([("12345678901234567890", "7"), ("1", "8")], "a string, b string")
    out = infer_column_types(df, ["a", "b"])
    assert dict(out.dtypes) == {"a": "string", "b": "bigint"}
    assert {r.a for r in out.collect()} == {"12345678901234567890", "1"}
