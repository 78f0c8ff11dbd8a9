"""Command-line reports: ``python -m cleanlens <dataset> ...``.

Each command loads one dataset, answers its questions and writes every answer
as Parquet below ``--out`` (overwriting).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cleanlens.session import recommended_conf


def _session(app: str, checkpoint_dir: str | None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    """Parses the command line, runs one report and writes its answers."""
    parser = argparse.ArgumentParser(prog="cleanlens")
    sub = parser.add_subparsers(dest="dataset", required=True)
    t = sub.add_parser("taxi", help="taxi trip report")
    t.add_argument("--trips", required=True)
    t.add_argument("--zones", required=True)
    t.add_argument("--monthly-pattern", default=None, help="glob of monthly files inside --trips")
    t.add_argument("--sample-fraction", type=float, default=None)
    o = sub.add_parser("orders", help="restaurant order report")
    o.add_argument("--lines", required=True)
    for name in ("weather", "patients", "flights"):
        sp = sub.add_parser(name, help=f"{name} report")
        sp.add_argument("--input", required=True)
    a = sub.add_parser("adoption", help="tool-adoption report and star schema")
    a.add_argument("--survey", required=True)
    for sp in sub.choices.values():
        sp.add_argument("--out", required=True)
        sp.add_argument(
            "--checkpoint-dir",
            default=None,
            help="shared folder for checkpointed tables (spark.checkpoint.dir), if the session has none",
        )
    args = parser.parse_args(argv)

    spark = _session(f"cleanlens-{args.dataset}", args.checkpoint_dir)
    out = args.out.rstrip("/")
    if args.dataset == "taxi":
        from cleanlens.plans.taxi import trip_report

        answers = trip_report(
            spark, args.trips, args.zones, f"{out}/work",
            sample_fraction=args.sample_fraction, monthly_pattern=args.monthly_pattern,
        )
    elif args.dataset == "orders":
        from cleanlens.plans.orders import orders_report

        answers = orders_report(spark, args.lines)
    elif args.dataset == "weather":
        from cleanlens.plans.weather import weather_report

        answers = weather_report(spark, args.input)
    elif args.dataset == "patients":
        from cleanlens.plans.patients import patients_report

        answers = patients_report(spark, args.input)
    elif args.dataset == "flights":
        from cleanlens.plans.flights import flights_report

        answers = flights_report(spark, args.input)
    else:
        from cleanlens.plans.adoption import adoption_report

        answers = adoption_report(spark, args.survey, f"{out}/star")
    for name, df in answers.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")


if __name__ == "__main__":
    main()
