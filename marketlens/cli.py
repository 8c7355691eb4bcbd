"""Command-line jobs that read a table folder and write their results.

    python -m marketlens.cli reports  --tables DIR --out DIR [--day 1111] [--k 100]
    python -m marketlens.cli features --tables DIR --out DIR
    python -m marketlens.cli score-logistic --tables DIR --out DIR
    python -m marketlens.cli score-forest --tables DIR --out DIR [--trees 500]
    python -m marketlens.cli evaluate --tables DIR --out DIR
    python -m marketlens.cli gd-scores --tables DIR --out DIR
    python -m marketlens.cli select-model --tables DIR --out DIR [--trees 500]
    python -m marketlens.cli score-with-history --tables DIR --out DIR
    python -m marketlens.cli landing --tables DIR --out DIR
    python -m marketlens.cli load-check --tables DIR --out DIR
    python -m marketlens.cli ingest --landing DIR --out DIR --checkpoint DIR
    python -m marketlens.cli stream --tables DIR --out DIR --checkpoint DIR [--trigger-seconds 60]

``--format`` tells reports, features and the model jobs what the folder holds:

    parquet   the tables as {name}.parquet (the default)
    csv       the tables as {name}.csv with a header line
    text      the shop's text files, such as user_log_000_00.csv
    lines     those files' lines as raw_lines.parquet
    mixed     text files told apart only by their header or number of fields (reports only)
    features  what the features job has written (model jobs only)

Targets that exist make a job fail unless --overwrite is given.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from marketlens import jobs, schemas
from marketlens.models import forest, logistic, merchant_history, selection
from marketlens.plans import landing as landing_plans
from marketlens.plans import features, quality, reports
from marketlens.session import build_session
from marketlens.sources import landing, tables, writers
from marketlens.streaming import io as stream_io
from marketlens.streaming import jobs as streams


def _mode(args) -> str:
    return "overwrite" if args.overwrite else "errorifexists"


def _log_and_profiles(spark, args):
    if args.format == "csv":
        found = tables.read_csv_folder(spark, args.tables)
        return found["user_log"], found["user_info"]
    if args.format in ("text", "lines"):
        return landing_plans.landing_tables(_lines(spark, args))
    if args.format == "mixed":
        return landing.read_mixed(spark, args.tables)
    return tables.read_user_log(spark, args.tables), tables.read_user_info(spark, args.tables)


def _lines(spark, args):
    read = landing.read_text_folder if args.format == "text" else tables.read_raw_lines
    return read(spark, args.tables)


def _features(spark, args):
    if args.format == "features":
        return writers.read_feature_folder(spark, args.tables)
    if args.format == "csv":
        found = tables.read_csv_folder(spark, args.tables)
        return features.pair_features(*[found[name] for name in ("train_pairs", "test_pairs", "user_info", "user_log")])
    if args.format in ("text", "lines"):
        return landing_plans.landing_pair_features(_lines(spark, args))
    return jobs.pair_features_of(spark, args.tables)


def run_reports(spark, args) -> None:
    out = reports.sale_day_reports(*_log_and_profiles(spark, args), day=args.day, k=args.k,
                                   actions=schemas.ENGAGEMENTS, ages=schemas.YOUNG_AGES)
    for name, lines in out.items():
        writers.write_report(lines, f"{args.out}/{name}", mode=_mode(args))


def run_features(spark, args) -> None:
    writers.write_feature_folder(_features(spark, args), args.out, _mode(args))


def run_score_logistic(spark, args) -> None:
    scored = logistic.score_logistic(_features(spark, args))
    writers.write_predictions(scored, args.out, mode=_mode(args))


def run_evaluate(spark, args) -> None:
    result = logistic.evaluate_logistic(_features(spark, args))
    line = F.concat(F.lit("Accuracy: "), F.col("accuracy").cast("string")).alias("line")
    writers.write_report(result.select(F.lit(1).alias("position"), line), args.out, mode=_mode(args))


def run_gd_scores(spark, args) -> None:
    scored = logistic.logistic_gd_scores(_features(spark, args))
    writers.write_predictions(scored, args.out, mode=_mode(args))


def run_select_model(spark, args) -> None:
    comparison, predictions = selection.select_model(_features(spark, args), args.trees)
    comparison.coalesce(1).write.mode(_mode(args)).option("header", True).csv(f"{args.out}/comparison")
    writers.write_predictions(predictions, f"{args.out}/predictions", mode=_mode(args))


def run_score_with_history(spark, args) -> None:
    found = _features(spark, args)
    scored = merchant_history.score_with_merchant_history(found)
    merchant_history.compare_with_features_alone(found, scored).coalesce(1).write.mode(_mode(args)).option("header", True).csv(f"{args.out}/comparison")
    writers.write_predictions(scored.where("split = 'test'").select("user_id", "merchant_id", "prob"), f"{args.out}/predictions", mode=_mode(args))


def run_load_check(spark, args) -> None:
    """Count matches by table and write the landed records that have none."""
    sides = jobs.landed_and_stored(spark, args.tables)
    quality.load_check(sides).write.mode(_mode(args)).parquet(f"{args.out}/summary")
    for name, (landed, stored) in sides.items():
        quality.lost_records(landed, stored).write.mode(_mode(args)).parquet(f"{args.out}/lost/{name}")


def run_landing(spark, args) -> None:
    raw = tables.read_raw_lines(spark, args.tables)
    mode = _mode(args)
    landing.parse_log_lines(raw).write.mode(mode).parquet(f"{args.out}/user_log")
    landing.parse_profile_lines(raw).write.mode(mode).parquet(f"{args.out}/user_info")
    landing.parse_pair_lines(raw).write.mode(mode).parquet(f"{args.out}/pairs")
    landing.quarantine(raw).write.mode(mode).parquet(f"{args.out}/quarantine")
    landing.line_audit(raw).write.mode(mode).parquet(f"{args.out}/audit")


def run_score_forest(spark, args) -> None:
    scored = forest.score_forest(_features(spark, args), trees=args.trees)
    writers.write_class_probabilities(scored, args.out, mode=_mode(args))


def run_ingest(spark, args) -> None:
    raw = stream_io.table_stream(spark, args.landing, "raw_lines", args.max_files)
    stream_io.run_available(lambda: streams.start_landing_ingest(raw, args.out, args.checkpoint))
    streams.read_landing_audit(spark, args.out).show(truncate=False)


def run_stream(spark, args) -> None:
    """Keep the sale-day rankings, buyer split and daily counts up to date as
    new log files arrive, until stopped; restarts resume from the checkpoints."""
    info = tables.read_user_info(spark, args.tables)
    trig = {"available_now": False, "trigger_seconds": args.trigger_seconds}

    def log():
        return stream_io.table_stream(spark, args.tables, "user_log", args.max_files)

    streams.start_hottest_items(log(), f"{args.out}/hottest_items", f"{args.checkpoint}/items", **trig)
    streams.start_popular_merchants_young(log(), info, f"{args.out}/popular_merchants_young",
                                          f"{args.checkpoint}/merchants", **trig)
    streams.start_buyer_gender_share(log(), info, f"{args.out}/buyer_gender_share",
                                     f"{args.checkpoint}/gender", **trig)
    streams.start_daily_action_counts(log(), f"{args.out}/daily_action_counts",
                                      f"{args.checkpoint}/daily", **trig)
    spark.streams.awaitAnyTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens")
    sub = parser.add_subparsers(dest="command", required=True)
    models = ("score-logistic", "score-forest", "evaluate", "gd-scores", "select-model", "score-with-history")
    for name in ("reports", "features", *models, "landing", "load-check"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="input folder")
        p.add_argument("--out", required=True)
        p.add_argument("--overwrite", action="store_true")
        if name == "reports":
            p.add_argument("--day", default=schemas.SALE_DAY)
            p.add_argument("--k", type=int, default=100)
        if name in ("score-forest", "select-model"):
            p.add_argument("--trees", type=int, default=forest.DEFAULT_TREES)
        if name in ("reports", "features", *models):
            p.add_argument("--format", default="parquet", help="what the input folder holds",
                           choices=["parquet", "csv", "text", "lines"] + ["features"] * (name in models) + ["mixed"] * (name == "reports"))
    p = sub.add_parser("ingest")
    p.add_argument("--landing", required=True, help="folder holding raw_lines.parquet")
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-files", type=int, default=None)
    p = sub.add_parser("stream")
    p.add_argument("--tables", required=True, help="folder whose user_log.parquet receives new files")
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger-seconds", type=int, default=60)
    p.add_argument("--max-files", type=int, default=None)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"marketlens-{args.command}")
    {"reports": run_reports, "features": run_features, "score-logistic": run_score_logistic,
     "score-forest": run_score_forest, "evaluate": run_evaluate, "gd-scores": run_gd_scores,
     "select-model": run_select_model, "score-with-history": run_score_with_history, "load-check": run_load_check, "landing": run_landing, "ingest": run_ingest, "stream": run_stream}[args.command](spark, args)


if __name__ == "__main__":
    main()
