import pytest

from cleanlens.plans import adoption
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    (adoption.overview_job, adoption.ADOPTION_OVERVIEW_SQL),
    (adoption.null_counts_job, adoption.ADOPTION_NULL_COUNTS_SQL),
    (adoption.typed_job, adoption.ADOPTION_TYPED_SQL),
    (adoption.levels_job, adoption.ADOPTION_LEVELS_SQL),
    (adoption.country_industry_job, adoption.ADOPTION_COUNTRY_INDUSTRY_SQL),
    (adoption.sentiment_text_job, adoption.ADOPTION_SENTIMENT_TEXT_SQL),
    (adoption.yearly_summary_job, adoption.ADOPTION_YEARLY_SUMMARY_SQL),
    (adoption.clean_job, adoption.ADOPTION_CLEAN_SQL),
    (adoption.tool_retention_job, adoption.ADOPTION_TOOL_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, which):
    tables = f"{data_root()}/{which}"
    assert_matches(job(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_star_joins_back_to_clean(spark, which):
    raw = adoption.load_survey(spark, f"{data_root()}/{which}/tool_adoption.parquet")
    clean = adoption.clean_survey(raw)
    parts = adoption.star_schema(clean)
    adoption.check_star_ids(parts)
    for name, (cols, id_col) in adoption.STAR_DIMENSIONS.items():
        dim = parts[name]
        assert dim.count() == dim.select(*cols).distinct().count()
    fact = parts["fact_adoption"]
    back = (
        fact.join(parts["dim_company"], "company_id")
        .join(parts["dim_time"], "time_id")
        .join(parts["dim_genai_tool"], "tool_id")
        .select(*clean.columns)
    )
    assert fact.count() == clean.count()
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_levels_thresholds(spark):
    df = spark.createDataFrame([(999,), (1000,), (5000,), (5001,), (None,)], "e int")
    got = [r[0] for r in df.select(adoption.adoption_level("e")).collect()]
    assert got == ["Low", "Medium", "Medium", "High", "Low"]


def test_sentiment_normalisation(spark):
    # Made-up sentiment text for the test.
    df = spark.createDataFrame([("Café_1, GREAT!\tok\x0bé",), (None,)], "s string")
    got = [r[0] for r in df.select(adoption.normalise_text("s")).collect()]
    assert got == ["caf_1 great\tok\x0b", None]


def test_standardise_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Productivity Change (%)` int, `productivity_change_pct` int")
    with pytest.raises(ValueError):
        adoption.type_survey(df)


def test_multiline_csv_with_declared_schema(spark, scratch_dir):
    path = f"{scratch_dir}/survey.csv"
    # Made-up survey rows for the test.
    with open(path, "w") as fh:
        fh.write("Company Name,Industry,Country,GenAI Tool,Adoption Year,Number of Employees Impacted,"
                 "New Roles Created,Training Hours Provided,Productivity Change (%),Employee Sentiment\n")
        fh.write('Acme,Retail,India,ChatGPT,2023,1200,4,30,12.5,"Said ""great"", then\nleft"\n')
        fh.write("Beta,Finance,,Gemini,2024,,1,10,-3.0,ok\n")
    raw = adoption.load_survey(spark, path)
    typed = adoption.type_survey(raw)
    assert typed.columns[:4] == ["company_name", "industry", "country", "genai_tool"]
    rows = typed.orderBy("company_name").collect()
    assert rows[0].employee_sentiment == 'Said "great", then\nleft'
    assert rows[1].country is None and rows[1].number_of_employees_impacted is None
    clean = adoption.clean_survey(raw).orderBy("company_name").collect()
    assert clean[1].country == "Unknown" and clean[1].adoption_level == "Low"


def test_csv_header_collisions_fail(spark, scratch_dir):
    path = f"{scratch_dir}/clash.csv"
    # Made-up survey rows for the test.
    with open(path, "w") as fh:
        fh.write("Company Name,Industry,industry ,Country\nAcme,Retail,Retail,India\n")
    with pytest.raises(ValueError):
        adoption.load_survey(spark, path)


def test_csv_columns_in_another_order(spark, scratch_dir):
    path = f"{scratch_dir}/reordered.csv"
    # Made-up survey rows for the test.
    with open(path, "w") as fh:
        fh.write("Adoption Year,Company Name,Productivity Change (%),Industry,Country,GenAI Tool,"
                 "Number of Employees Impacted,New Roles Created,Training Hours Provided,Employee Sentiment\n")
        fh.write('2024,Acme,2.5,Retail,India,Gemini,6000,3,12,"fine, thanks"\n')
    row = adoption.type_survey(adoption.load_survey(spark, path)).first()
    assert (row.company_name, row.adoption_year, row.productivity_change_pct, row.employee_sentiment) == (
        "Acme", 2024, 2.5, "fine, thanks")
    assert adoption.clean_survey(adoption.load_survey(spark, path)).first().adoption_level == "High"


def test_report_writes_and_counts_every_answer(spark, odd):
    rows = {r.answer: r.rows for r in adoption.report_job(spark, odd).collect()}
    survey = spark.read.parquet(f"{odd}/tool_adoption.parquet").count()
    assert len(rows) == 12 and rows["adoption_overview"] == 1
    assert {rows[k] for k in ("fact_adoption", "adoption_clean", "adoption_typed", "adoption_sentiment_text")} == {survey}
    assert rows["dim_time"] == adoption.clean_job(spark, odd).select("adoption_year").distinct().count()
