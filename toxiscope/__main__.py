"""Command-line entry points.

    python -m toxiscope train-run --root TABLES --out RUN_DIR --database DB [--cap N] [--holdout K]
    python -m toxiscope evaluate  --models MODEL_ROOT --test TEST_ROWS [--version V]
    python -m toxiscope publish   --corpus CORPUS_ROWS --database DB --warehouse DIR
    python -m toxiscope replay    --root TABLES --out RUN_DIR [--ticks N] [--seed S] [KAFKA]
    python -m toxiscope ingest    --root TABLES --out RUN_DIR [--max-per-trigger M] [--continuous] [KAFKA]
    python -m toxiscope score     --root TABLES --out RUN_DIR --models MODEL_ROOT --database DB [--continuous] [KAFKA]
    python -m toxiscope compact   --out RUN_DIR

KAFKA is ``--kafka SERVERS --topic TOPIC``: messages then go to or come from that topic instead of files.
Each command builds (or joins) a session; cluster settings come from
spark-submit.  A failing stage raises, leaving earlier outputs readable.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="toxiscope")
    sub = parser.add_subparsers(dest="command", required=True)

    def command(name: str, text: str, *required: str) -> argparse.ArgumentParser:
        made = sub.add_parser(name, help=text)
        for option in required:
            made.add_argument(f"--{option}", required=True)
        return made

    run = command("train-run", "prepare, train, evaluate and publish the corpus", "root", "out", "database")
    run.add_argument("--cap", type=int, default=10_000)
    run.add_argument("--holdout", type=int, default=3_000)
    command("evaluate", "evaluate a saved model on test rows", "models", "test").add_argument(
        "--version", help="default: the newest published one")
    command("publish", "append corpus rows to the corpus table", "corpus", "database", "warehouse")
    replay = command("replay", "send the test split as messages", "root", "out")
    replay.add_argument("--ticks", type=int, help="messages to send; default: as many as the landed topic holds")
    replay.add_argument("--seed", default="42")
    ingest = command("ingest", "ingest the message topic exactly once", "root", "out")
    ingest.add_argument("--max-per-trigger", type=int, default=1_000, help="files, or records from Kafka, per micro-batch")
    score = command("score", "score the message topic into the predictions table", "root", "out", "models", "database")
    command("compact", "merge the small files of a scoring run's predictions", "out")
    for streaming in (ingest, score):
        streaming.add_argument("--continuous", action="store_true")
    for messages in (replay, ingest, score):
        messages.add_argument("--kafka", metavar="SERVERS")
        messages.add_argument("--topic", default="messages")
    return parser


def _topic_stream(spark: SparkSession, args: argparse.Namespace, max_per_trigger: int | None = None) -> DataFrame:
    """The message stream that the arguments name."""
    from toxiscope.sources.messages import kafka_options, message_source
    from toxiscope.sources.tables import FILES_PER_TRIGGER, stream_source
    if args.kafka:
        return message_source(spark, "kafka", kafka_options(args.kafka, args.topic, True), max_per_trigger=max_per_trigger)
    return stream_source(spark, args.root, "message_log", max_per_trigger or FILES_PER_TRIGGER)


def _run(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run the command; returns what it reports."""
    from toxiscope.plans import models, publishing, streams
    trigger = {"processingTime": "10 seconds"} if getattr(args, "continuous", False) else None
    if args.command == "train-run":
        return publishing.end_to_end(spark, args.root, args.out, args.database, args.cap, args.holdout).first().asDict()
    if args.command == "evaluate":
        from toxiscope.operators.model import latest_version, load_version
        version = args.version or latest_version(spark, args.models)
        if version is None:
            raise FileNotFoundError(f"no published model under {args.models}")
        result = models.evaluate(load_version(args.models, version), spark.read.parquet(args.test)).first()
        return {"version": version, **result.asDict()}
    if args.command == "publish":
        from toxiscope.operators.corpus_table import ensure_corpus_table, publish_corpus
        table = ensure_corpus_table(spark, args.database, db_location=args.warehouse)
        publish_corpus(spark, spark.read.parquet(args.corpus), table)
        return {"table": table, "rows": spark.table(table).count()}
    if args.command == "replay":
        from toxiscope.plans.messages import replay_test_messages
        from toxiscope.sources.messages import kafka_options, message_sink
        sent = replay_test_messages(spark, args.root, args.ticks, args.seed, out_dir=args.out)
        if args.kafka:
            message_sink(sent, "kafka", kafka_options(args.kafka, args.topic, False))
        return {"messages": sent.count()}
    if args.command == "ingest":
        return streams.run_ingest(spark, _topic_stream(spark, args, args.max_per_trigger), args.out, trigger)
    if args.command == "score":
        return streams.run_scoring(spark, args.root, args.out, args.models, args.database, _topic_stream(spark, args), trigger)
    from toxiscope.streaming.compaction import compact_folder
    return {"merged_files": compact_folder(spark, streams.scoring_paths(args.out)["scored"], streams.SCORED_SCHEMA)}


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from toxiscope.session import build_session
    print(json.dumps(_run(build_session("toxiscope"), args)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
