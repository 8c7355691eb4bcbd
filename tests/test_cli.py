"""The command-line jobs write their files, and refuse to overwrite by default."""

import os

import pytest

from marketlens import cli
from marketlens.sources import tables


def _lines(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    out = []
    for p in parts:
        with open(os.path.join(folder, p), encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_reports_write_four_ordered_files(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(scratch, "reports")
    cli.main(["reports", "--tables", tables, "--out", out])
    assert sorted(os.listdir(out)) == ["age", "gender", "items", "merchants"]
    items = _lines(os.path.join(out, "items"))
    assert items[0].startswith("rank 1: item_id=") and len(items) <= 100
    assert [int(line.split(":")[0].split()[1]) for line in items] == list(range(1, len(items) + 1))
    assert len(_lines(os.path.join(out, "gender"))) == 2
    assert len(_lines(os.path.join(out, "age"))) == 7
    with pytest.raises(Exception):
        cli.main(["reports", "--tables", tables, "--out", out])
    cli.main(["reports", "--tables", tables, "--out", out, "--overwrite"])


def test_features_and_predictions_files(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cli.main(["features", "--tables", tables, "--out", os.path.join(scratch, "f")])
    train = [line for line in _lines_csv(os.path.join(scratch, "f", "train"))]
    assert train and all(len(line.split(",")) == 13 for line in train)
    test = _lines_csv(os.path.join(scratch, "f", "test"))
    assert test and all(len(line.split(",")) == 12 for line in test)
    cli.main(["score-logistic", "--tables", tables, "--out", os.path.join(scratch, "p")])
    preds = _lines(os.path.join(scratch, "p"))
    assert len(preds) == len(test)
    assert all(len(line.split(",")[2].split(".")[1]) == 16 for line in preds)


def _lines_csv(folder):
    out = []
    for p in sorted(os.listdir(folder)):
        if p.endswith(".csv"):
            with open(os.path.join(folder, p)) as fh:
                out.extend(fh.read().splitlines())
    return out


def _small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_csv_tables_and_saved_features_give_the_same_scores(spark, scratch):
    for name in ("user_log", "user_info", "train_pairs", "test_pairs"):
        tables.read_table(spark, _small(), name).write.option("header", True).csv(f"{scratch}/csv/{name}.csv")
    cli.main(["features", "--tables", f"{scratch}/csv", "--format", "csv", "--out", f"{scratch}/features"])
    cli.main(["score-logistic", "--tables", _small(), "--out", f"{scratch}/direct"])
    cli.main(["score-logistic", "--tables", f"{scratch}/features", "--format", "features", "--out", f"{scratch}/saved"])
    direct, saved = ({line.rsplit(",", 1)[0]: float(line.rsplit(",", 1)[1]) for line in _lines(f"{scratch}/{name}")}
                     for name in ("direct", "saved"))
    assert saved == pytest.approx(direct, abs=0.01)


def test_reports_from_text_files_equal_those_from_their_lines(spark, scratch):
    os.makedirs(f"{scratch}/files")
    lines = tables.read_raw_lines(spark, _small()).orderBy("file_name", "line_no").collect()
    for r in lines:
        with open(f"{scratch}/files/{r.file_name}", "a", encoding="utf-8", newline="") as fh:
            fh.write(r.line + "\n")
    cli.main(["reports", "--tables", f"{scratch}/files", "--format", "text", "--out", f"{scratch}/text"])
    cli.main(["reports", "--tables", _small(), "--format", "lines", "--out", f"{scratch}/lines"])
    for name in ("items", "merchants", "gender", "age"):
        assert _lines(f"{scratch}/text/{name}") == _lines(f"{scratch}/lines/{name}")


def test_model_commands_start_from_saved_features(spark, scratch):
    cli.main(["features", "--tables", _small(), "--out", f"{scratch}/features"])
    start = ["--tables", f"{scratch}/features", "--format", "features"]
    cli.main(["evaluate", *start, "--out", f"{scratch}/accuracy"])
    assert 0 <= float(_lines(f"{scratch}/accuracy")[0].removeprefix("Accuracy: ")) <= 1
    pairs = tables.read_test_pairs(spark, _small()).count()
    cli.main(["score-forest", *start, "--trees", "5", "--out", f"{scratch}/forest"])
    scored = spark.read.option("header", True).csv(f"{scratch}/forest")
    assert scored.columns == ["user_id", "merchant_id", "prob_0", "prob_1", "prediction"]
    assert scored.where("abs(double(prob_0) + double(prob_1) - 1) < 1e-9").count() == pairs
    cli.main(["select-model", *start, "--trees", "5", "--out", f"{scratch}/best"])
    compared = spark.read.option("header", True).csv(f"{scratch}/best/comparison").collect()
    assert sorted(r.model for r in compared) == ["forest", "logistic"] and [r.chosen for r in compared].count("true") == 1
    assert len(_lines(f"{scratch}/best/predictions")) == pairs


def test_load_check_writes_lost_records(spark, scratch):
    cli.main(["load-check", "--tables", _small(), "--out", f"{scratch}/check"])
    assert spark.read.parquet(f"{scratch}/check/summary").count() == 4
    assert sorted(os.listdir(f"{scratch}/check/lost")) == ["test_pairs", "train_pairs", "user_info", "user_log"]
