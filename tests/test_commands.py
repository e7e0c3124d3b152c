import json

from toxiscope.__main__ import main
from toxiscope.operators import model as ML
from toxiscope.schemas import CORPUS
from toxiscope.session import new_run_dir
from toxiscope.sources.messages import kafka_options


def test_publish_replay_score_and_evaluate(spark, sf0001, capsys):
    """The commands one after another, on a corpus made up for the test."""
    def run(*args):
        assert main(list(args)) == 0
        return json.loads(capsys.readouterr().out.strip().splitlines()[-1])

    out = new_run_dir(spark, "commands")
    rows = [(i, i % 2, f"{'bad' if i % 2 else 'nice'} word{i % 7}") for i in range(60)]
    spark.createDataFrame(rows, CORPUS).write.parquet(f"{out}/corpus")
    publish = ("publish", "--corpus", f"{out}/corpus", "--database", "commands_db", "--warehouse", f"{out}/db")
    assert [run(*publish)["rows"] for _ in range(2)] == [60, 120]
    version = ML.save_version(ML.fit_pipeline(spark.read.parquet(f"{out}/corpus"), maxIter=5), f"{out}/models")
    found = run("evaluate", "--models", f"{out}/models", "--test", f"{out}/corpus")
    assert (found["version"], found["n_rows"], found["auc"]) == (version, 60, 1.0)
    assert run("replay", "--root", sf0001, "--out", f"{out}/replay", "--ticks", "25") == {"messages": 25}
    assert spark.read.text(f"{out}/replay/messages").count() == 25
    paths = run("score", "--root", sf0001, "--out", f"{out}/scores", "--models", f"{out}/models", "--database", "commands_scores")
    assert spark.table(paths["table"]).count() > 0
    # A single micro-batch leaves nothing to merge.
    assert run("compact", "--out", f"{out}/scores") == {"merged_files": 0}


def test_kafka_options():
    assert kafka_options("a:1,b:2", "t", True) == {"kafka.bootstrap.servers": "a:1,b:2", "subscribe": "t"}
    assert kafka_options("a:1", "t", False) == {"kafka.bootstrap.servers": "a:1", "topic": "t"}
