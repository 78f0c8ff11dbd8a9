"""Generative-AI tool adoption survey: profiling, typing, cleaning and a star schema.

Input: one row per company report with free-text sentiment that may hold
quotes, commas, newlines and accents. Column names are standardised to snake
case; text values keep their case and spaces, so variants count separately.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.functions.scalars import label_by_rules, normalise_text, trim_space, truncate_text
from cleanlens.operators.columns import snake_name, standardise_columns
from cleanlens.operators.profiling import null_profile
from cleanlens.operators.star import assert_unique_ids, build_star
from cleanlens.session import new_work_dir
from cleanlens.sources.files import read_csv_multiline, table_path, text_format_of, write_parquet

# Declared schema of the survey file (a multi-line CSV cannot be split, so an
# inference pass would read it twice on one task).
SURVEY_SCHEMA = (
    "company_name string, industry string, country string, genai_tool string, "
    "adoption_year int, number_of_employees_impacted int, new_roles_created int, "
    "training_hours_provided int, productivity_change_pct double, employee_sentiment string"
)
TEXT_COLUMNS = ("company_name", "industry", "country", "genai_tool")
MEASURES = (
    "number_of_employees_impacted",
    "new_roles_created",
    "training_hours_provided",
    "productivity_change_pct",
)
TYPED_COLUMNS = (
    *TEXT_COLUMNS,
    "adoption_year",
    "number_of_employees_impacted",
    "new_roles_created",
    "training_hours_provided",
    "productivity_change_pct",
    "employee_sentiment",
)


def _declared_types() -> dict[str, str]:
    pairs = [field.strip().split(" ", 1) for field in SURVEY_SCHEMA.split(",")]
    return {name: dtype for name, dtype in pairs}


def load_survey(spark: SparkSession, path: str) -> DataFrame:
    """The survey as read: a multi-line CSV with the declared schema, or Parquet.

    For CSV the header record is read first; its names are standardised and
    must not collide, and each column gets the declared type of its
    standardised name (text for unknown columns), in the file's own order.
    """
    if text_format_of(path) is None:
        return spark.read.parquet(path)
    header = (
        spark.read.option("header", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
        .limit(1)
        .first()
    )
    names = [str(h) for h in header]
    standard = [snake_name(n) for n in names]
    clashes = {n for n in standard if standard.count(n) > 1}
    if clashes:
        raise ValueError(f"survey columns collide after standardising: {sorted(clashes)}")
    types = _declared_types()
    schema = ", ".join(f"`{n}` {types.get(s, 'string')}" for n, s in zip(names, standard))
    return read_csv_multiline(spark, path, schema)


def _int(c: str):
    return F.col(c).try_cast("double").try_cast("int")


def type_survey(raw: DataFrame) -> DataFrame:
    """Standardised names; year, training hours and employees as int, productivity as float.

    ``new_roles_created`` keeps its type; nothing is filled.
    """
    df = standardise_columns(raw)
    return df.withColumns(
        {
            "adoption_year": _int("adoption_year"),
            "training_hours_provided": _int("training_hours_provided"),
            "number_of_employees_impacted": _int("number_of_employees_impacted"),
            "productivity_change_pct": F.col("productivity_change_pct").try_cast("float"),
        }
    )


def adoption_level(employees) -> F.Column:
    """'High' above 5000, 'Medium' from 1000 to 5000, otherwise (NULL too) 'Low'."""
    e = F.col(employees) if isinstance(employees, str) else employees
    return label_by_rules([(e > 5000, "High"), (e >= 1000, "Medium")], "Low")


def overview(raw: DataFrame) -> DataFrame:
    """Rows, columns, sorted distinct non-NULL tools, distinct industries (NULL counts as one)."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(raw.columns)).cast("int").alias("columns"),
        F.sort_array(F.collect_set("genai_tool")).alias("unique_genai_tools"),
        (F.count_distinct("industry") + F.coalesce(F.max(F.col("industry").isNull().cast("int")), F.lit(0)))
        .cast("bigint")
        .alias("distinct_industries"),
    )


def null_counts(raw: DataFrame) -> DataFrame:
    """NULL count of every column under its standardised name."""
    return null_profile(standardise_columns(raw), with_rank=False).select("column_name", "null_count")


def levels(typed: DataFrame) -> DataFrame:
    """Rows per adoption level."""
    return typed.groupBy(adoption_level("number_of_employees_impacted").alias("adoption_level")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def country_industry(typed: DataFrame) -> DataFrame:
    """Distinct companies, mean productivity change and new roles per country and industry."""
    return typed.groupBy("country", "industry").agg(
        F.count_distinct("company_name").alias("total_companies"),
        F.avg("productivity_change_pct").alias("avg_productivity_change"),
        F.sum("new_roles_created").cast("bigint").alias("total_new_roles_created"),
    )


def sentiment_text(typed: DataFrame) -> DataFrame:
    """Sentiment lowercased and stripped to ASCII word characters and white space."""
    return typed.withColumn("employee_sentiment", normalise_text("employee_sentiment"))


def tool_retention(typed: DataFrame) -> DataFrame:
    """Per tool and year: companies using it, and how many stayed, joined or left since the year before.

    Every use also counts as "used the year before" in the following year, so one
    aggregation per company answers both questions and no join is needed.
    """
    company = F.lower(trim_space("company_name")).alias("company")
    uses = typed.select("genai_tool", company, "adoption_year").dropna()
    year = F.col("adoption_year")
    seen = F.array(
        F.struct(year.alias("adoption_year"), F.lit(1).alias("now"), F.lit(0).alias("before")),
        F.struct((year + 1).alias("adoption_year"), F.lit(0).alias("now"), F.lit(1).alias("before")),
    )
    per_company = (
        uses.select("genai_tool", "company", F.inline(seen))
        .groupBy("genai_tool", "adoption_year", "company")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    counts = per_company.groupBy("genai_tool", "adoption_year").agg(
        F.sum("now").alias("companies"),
        F.sum(F.col("now") * F.col("before")).alias("retained"),
        F.sum("before").alias("__before"),
    )
    return counts.where("companies > 0").select(
        "genai_tool",
        "adoption_year",
        "companies",
        "retained",
        (F.col("companies") - F.col("retained")).alias("gained"),
        (F.col("__before") - F.col("retained")).alias("lost"),
        F.try_divide(F.col("retained").cast("double"), "__before").alias("retention_rate"),
    )


def yearly_summary(typed: DataFrame) -> DataFrame:
    """Per year: distinct companies, mean training hours and the tool with the most rows.

    Tool counts are aggregated per (year, tool) first, so a dominant tool costs
    one row per year; ties go to the smallest tool text with NULL last.
    """
    stats = typed.groupBy("adoption_year").agg(
        F.count_distinct("company_name").alias("number_of_companies"),
        F.avg("training_hours_provided").alias("avg_training_hours"),
    )
    tools = (
        typed.groupBy("adoption_year", "genai_tool")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("adoption_year")
        .agg(
            F.min_by(
                F.col("genai_tool"),
                F.struct(-F.col("n"), F.col("genai_tool").isNull(), F.col("genai_tool")),
            ).alias("most_adopted_tool")
        )
        .filter(F.col("adoption_year").isNotNull())
    )
    return stats.join(tools, on="adoption_year", how="left").select(
        "adoption_year", "number_of_companies", "avg_training_hours", "most_adopted_tool"
    )


def clean_survey(raw: DataFrame) -> DataFrame:
    """Typed survey with NULLs filled, the adoption level added and sentiment cut to 100 characters."""
    typed = type_survey(raw)
    filled = typed.fillna(
        {
            "number_of_employees_impacted": 0,
            "new_roles_created": 0,
            "training_hours_provided": 0,
            "adoption_year": 0,
            "productivity_change_pct": 0.0,
            "company_name": "Unknown",
            "industry": "Unknown",
            "country": "Unknown",
            "genai_tool": "Unknown",
            "employee_sentiment": "",
        }
    )
    return filled.select(
        *[F.col(c) for c in TYPED_COLUMNS if c != "employee_sentiment"],
        truncate_text("employee_sentiment", 100).alias("employee_sentiment"),
        adoption_level("number_of_employees_impacted").alias("adoption_level"),
    )


STAR_DIMENSIONS = {
    "dim_company": (("company_name", "industry", "country"), "company_id"),
    "dim_time": (("adoption_year",), "time_id"),
    "dim_genai_tool": (("genai_tool",), "tool_id"),
}
FACT_MEASURES = (*MEASURES, "adoption_level", "employee_sentiment")


def star_schema(clean: DataFrame) -> dict[str, DataFrame]:
    """dim_company, dim_time, dim_genai_tool and fact_adoption from the cleaned survey."""
    parts = build_star(clean, STAR_DIMENSIONS, FACT_MEASURES)
    parts["fact_adoption"] = parts.pop("fact")
    return parts


def check_star_ids(parts: dict[str, DataFrame]) -> None:
    """Raises when a dimension holds an id twice."""
    for name, (_, id_col) in STAR_DIMENSIONS.items():
        assert_unique_ids(parts[name], id_col, name)


def write_star(parts: dict[str, DataFrame], out_dir: str) -> None:
    """Checks id uniqueness, then writes the four tables as Parquet below ``out_dir``."""
    check_star_ids(parts)
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")


def adoption_report(spark: SparkSession, path: str, out_dir: str) -> dict[str, DataFrame]:
    """Overview, summaries, typed and cleaned rows, sentiment text and the star build from one load of the survey."""
    raw = load_survey(spark, path)
    typed = type_survey(raw)
    clean = clean_survey(raw)
    parts = star_schema(clean)
    write_star(parts, out_dir)
    return {
        "overview": overview(raw),
        "null_counts": null_counts(raw),
        "levels": levels(typed),
        "country_industry": country_industry(typed),
        "yearly_summary": yearly_summary(typed),
        "typed": typed,
        "sentiment_text": sentiment_text(typed),
        "clean": clean,
        **{name: spark.read.parquet(f"{out_dir.rstrip('/')}/{name}") for name in parts},
    }


def _raw(spark, tables_dir):
    return load_survey(spark, table_path(tables_dir, "tool_adoption"))


def report_job(spark, tables_dir):
    """Writes every answer of the study as a table below the shared work folder; returns their row counts."""
    out_dir = new_work_dir(spark, "adoption-report")
    answers = adoption_report(spark, table_path(tables_dir, "tool_adoption"), out_dir)
    counts = []
    for key, answer in answers.items():
        name = key if key in (*STAR_DIMENSIONS, "fact_adoption") else f"adoption_{key}"
        if name != key:  # the star tables are written already
            write_parquet(answer, f"{out_dir}/{name}")
        written = spark.read.schema(answer.schema).parquet(f"{out_dir}/{name}")
        counts.append(written.agg(F.lit(name).alias("answer"), F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionAll, counts)


def overview_job(spark, tables_dir):
    return overview(_raw(spark, tables_dir))


def null_counts_job(spark, tables_dir):
    return null_counts(_raw(spark, tables_dir))


def typed_job(spark, tables_dir):
    return type_survey(_raw(spark, tables_dir))


def levels_job(spark, tables_dir):
    return levels(type_survey(_raw(spark, tables_dir)))


def country_industry_job(spark, tables_dir):
    return country_industry(type_survey(_raw(spark, tables_dir)))


def sentiment_text_job(spark, tables_dir):
    return sentiment_text(type_survey(_raw(spark, tables_dir)))


def yearly_summary_job(spark, tables_dir):
    return yearly_summary(type_survey(_raw(spark, tables_dir)))


def tool_retention_job(spark, tables_dir):
    return tool_retention(type_survey(_raw(spark, tables_dir)))


def clean_job(spark, tables_dir):
    return clean_survey(_raw(spark, tables_dir))


def star_schema_job(spark, tables_dir):
    """The fact table of the star; the dimension ids are checked for uniqueness first."""
    parts = star_schema(clean_survey(_raw(spark, tables_dir)))
    check_star_ids(parts)
    return parts["fact_adoption"]


# Reference SQL (DuckDB) over a view named tool_adoption.
ADOPTION_TYPED_SQL = """
SELECT company_name, industry, country, genai_tool,
       TRY_CAST(trunc(TRY_CAST(adoption_year AS DOUBLE)) AS INTEGER) AS adoption_year,
       TRY_CAST(trunc(TRY_CAST(number_of_employees_impacted AS DOUBLE)) AS INTEGER) AS number_of_employees_impacted,
       new_roles_created,
       TRY_CAST(trunc(TRY_CAST(training_hours_provided AS DOUBLE)) AS INTEGER) AS training_hours_provided,
       TRY_CAST(productivity_change_pct AS FLOAT) AS productivity_change_pct,
       employee_sentiment
FROM tool_adoption
"""
_TYPED = f"WITH t AS ({ADOPTION_TYPED_SQL})\n"
_LEVEL = (
    "CASE WHEN number_of_employees_impacted > 5000 THEN 'High' "
    "WHEN number_of_employees_impacted >= 1000 THEN 'Medium' ELSE 'Low' END"
)

ADOPTION_OVERVIEW_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS rows, 10 AS columns,
       list_sort(list_distinct(list(genai_tool) FILTER (WHERE genai_tool IS NOT NULL))) AS unique_genai_tools,
       CAST(COUNT(DISTINCT industry) + COALESCE(MAX(CASE WHEN industry IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS distinct_industries
FROM tool_adoption
"""

ADOPTION_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count FROM tool_adoption"
    for c in TYPED_COLUMNS
)

ADOPTION_LEVELS_SQL = _TYPED + f"SELECT {_LEVEL} AS adoption_level, CAST(COUNT(*) AS BIGINT) AS rows FROM t GROUP BY 1"

ADOPTION_COUNTRY_INDUSTRY_SQL = _TYPED + """
SELECT country, industry, CAST(COUNT(DISTINCT company_name) AS BIGINT) AS total_companies,
       AVG(productivity_change_pct) AS avg_productivity_change,
       CAST(SUM(new_roles_created) AS BIGINT) AS total_new_roles_created
FROM t GROUP BY country, industry
"""

ADOPTION_SENTIMENT_TEXT_SQL = _TYPED + """
SELECT company_name, industry, country, genai_tool, adoption_year, number_of_employees_impacted,
       new_roles_created, training_hours_provided, productivity_change_pct,
       regexp_replace(lower(employee_sentiment), '[^A-Za-z0-9_ \\t\\n\\x0B\\f\\r]', '', 'g') AS employee_sentiment
FROM t
"""

ADOPTION_YEARLY_SUMMARY_SQL = _TYPED + """
, tools AS (
  SELECT adoption_year, genai_tool,
         row_number() OVER (PARTITION BY adoption_year ORDER BY COUNT(*) DESC, genai_tool ASC NULLS LAST) AS rn
  FROM t GROUP BY adoption_year, genai_tool)
SELECT s.adoption_year, s.number_of_companies, s.avg_training_hours,
       CASE WHEN s.adoption_year IS NOT NULL THEN tl.genai_tool END AS most_adopted_tool
FROM (SELECT adoption_year, CAST(COUNT(DISTINCT company_name) AS BIGINT) AS number_of_companies,
             AVG(training_hours_provided) AS avg_training_hours
      FROM t GROUP BY adoption_year) s
LEFT JOIN tools tl ON tl.adoption_year IS NOT DISTINCT FROM s.adoption_year AND tl.rn = 1
"""

ADOPTION_TOOL_RETENTION_SQL = _TYPED + """
, u AS (SELECT DISTINCT genai_tool, adoption_year, lower(trim(company_name, E' \\t\\n\\r\\f\\v')) AS company FROM t
        WHERE genai_tool IS NOT NULL AND adoption_year IS NOT NULL AND company_name IS NOT NULL),
years AS (SELECT genai_tool, adoption_year, CAST(COUNT(*) AS BIGINT) AS companies FROM u GROUP BY 1, 2),
stayed AS (SELECT a.genai_tool, a.adoption_year, CAST(COUNT(*) AS BIGINT) AS n
           FROM u a JOIN u b ON a.genai_tool = b.genai_tool AND a.company = b.company AND b.adoption_year = a.adoption_year - 1
           GROUP BY 1, 2)
SELECT y.genai_tool, y.adoption_year, y.companies, COALESCE(s.n, 0) AS retained, y.companies - COALESCE(s.n, 0) AS gained,
       COALESCE(p.companies, 0) - COALESCE(s.n, 0) AS lost, COALESCE(s.n, 0) / p.companies AS retention_rate
FROM years y LEFT JOIN stayed s ON s.genai_tool = y.genai_tool AND s.adoption_year = y.adoption_year
LEFT JOIN years p ON p.genai_tool = y.genai_tool AND p.adoption_year = y.adoption_year - 1
"""

ADOPTION_CLEAN_SQL = _TYPED + f"""
SELECT COALESCE(company_name, 'Unknown') AS company_name, COALESCE(industry, 'Unknown') AS industry,
       COALESCE(country, 'Unknown') AS country, COALESCE(genai_tool, 'Unknown') AS genai_tool,
       COALESCE(adoption_year, 0) AS adoption_year,
       COALESCE(number_of_employees_impacted, 0) AS number_of_employees_impacted,
       COALESCE(new_roles_created, 0) AS new_roles_created,
       COALESCE(training_hours_provided, 0) AS training_hours_provided,
       COALESCE(productivity_change_pct, CAST(0.0 AS FLOAT)) AS productivity_change_pct,
       substring(COALESCE(employee_sentiment, ''), 1, 100) AS employee_sentiment,
       CASE WHEN COALESCE(number_of_employees_impacted, 0) > 5000 THEN 'High'
            WHEN COALESCE(number_of_employees_impacted, 0) >= 1000 THEN 'Medium' ELSE 'Low' END AS adoption_level
FROM t
"""
