"""Column expressions for links, ids, titles, criteria and descriptions (inputs made up for the tests)."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import schemas
from hirelens.functions import fields as FF
from hirelens.functions import urls


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_clean_url_cuts_at_first_question_mark(spark):
    df = one_col(spark, ["/jobs/view/a-1?x=1?y", "/jobs/view/b#top", "/c?#d", None])
    got = [r[0] for r in df.select(urls.clean_url(F.col("v"))).collect()]
    assert got == ["/jobs/view/a-1", "/jobs/view/b#top", "/c", None]


def test_job_id_needs_exactly_one_long_digit_run(spark):
    links = [
        "/jobs/view/analyst-at-acme-3700000001",
        "/jobs/view/analyst-at-acme-1234567",
        "/jobs/view/team-20240101-at-acme-3700000002",
        "/jobs/view/analyst-at-acme-١٢٣٤٥٦٧٨",
        "/jobs/view/12345678",
    ]
    got = [r[0] for r in one_col(spark, links).select(urls.extract_job_id(F.col("v"))).collect()]
    assert got == ["3700000001", None, None, "١٢٣٤٥٦٧٨", None]


def test_search_keys_escape_only_spaces(spark):
    df = spark.createDataFrame([("Data  Scientist+",)], "keyword string")
    row = urls.search_keys(df).first()
    assert row.slug == "data--scientist+"
    assert "keywords=data%20%20scientist+&" in row.search_url


def test_company_and_walls(spark):
    titles = ["Acme hiring Analyst hiring now", "Careers at Acme | JobBoard", "Sign Up | LinkedIn", None]
    df = one_col(spark, titles).select(
        FF.extract_company(F.col("v")).alias("c"), FF.is_wall(F.col("v")).alias("w")
    )
    assert [tuple(r) for r in df.collect()] == [
        ("Acme", False),
        ("Careers at Acme | JobBoard", False),
        ("Sign Up | LinkedIn", True),
        (None, False),
    ]


def test_criteria_by_position_strip_spaces_and_newlines_only(spark):
    df = spark.createDataFrame(
        [(["\n Senior \n", "\tFull-time", "IT", "Finance", "Extra"],), (["Entry"],), (None,)],
        "c array<string>",
    )
    got = [tuple(r) for r in df.select(*FF.map_criteria(F.col("c"))).collect()]
    assert got == [
        ("Senior", "\tFull-time", "IT", "Finance"),
        ("Entry", None, None, None),
        (None, None, None, None),
    ]


BLOCKS = T.StructType([T.StructField("b", T.ArrayType(schemas.BLOCK))])


def test_render_description_and_mentions(spark):
    rows = [
        (
            [
                {"tag": None, "text": "\n"},
                {"tag": "p", "text": "\nAbout us\n"},
                {"tag": "br", "text": ""},
                {"tag": "ul", "text": "SQL3 years experience"},
                {"tag": "p", "text": "A degree and experience"},
            ],
        ),
        ([{"tag": "br", "text": ""}],),
        (None,),
        ([{"tag": "p", "text": "Nothing here"}],),
    ]
    df = spark.createDataFrame(rows, BLOCKS).select(
        FF.render_description(F.col("b")).alias("d"),
        FF.extract_mentions(F.col("b"), "experience").alias("e"),
        FF.extract_mentions(F.col("b"), "degree").alias("g"),
    )
    got = [tuple(r) for r in df.collect()]
    assert got[0] == (
        "\nAbout us\n•SQL3 years experience\nA degree and experience\n",
        "•SQL3 years experience\n•A degree and experience\n",
        "•A degree and experience\n",
    )
    assert got[1] == (None, None, None)
    assert got[2] == (None, None, None)
    assert got[3] == ("Nothing here\n", "", "")
