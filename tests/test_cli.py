"""End-to-end CLI tests that run the commands in the order an operator would."""

import pytest

from starsift import cli
from starsift.sources.review_csv import HEADER, write_review_csv
from tests.helpers import (
    get_data_file_mtimes,
    records,
    make_reviews_df,
    to_sorted_tuples,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(command.replace("@", f"{tmp_path}/").split())


@pytest.fixture
def export(spark, tmp_path):
    write_review_csv(
        make_reviews_df(spark, [("1", "Stale!"), ("5", "Tasty.")] * 100),
        f"{tmp_path}/export",
    )


def test_train_publish_score_and_report_workflow(spark, run, export, tmp_path, capsys):
    run("train --csv @export --store @model --buckets 64")
    run("evaluation-page --store @model")
    assert "100.00%" in capsys.readouterr().out

    n_held_out = spark.read.parquet(
        f"{tmp_path}/model/version=1/test_set.parquet"
    ).count()
    run("publish --store @model --topic @topic")
    run("score --topic @topic --model @model --table @predictions --feed @feed --drain")
    run("publish --store @model --topic @topic --skip-stored @predictions")
    run("score --topic @topic --model @model --table @predictions --feed @feed --drain")
    run("compact --table @predictions")
    assert len(get_data_file_mtimes(tmp_path / "predictions")) == 1
    run("catch-up --table @predictions --feed @feed")
    run("backfill --table @predictions --model @model")
    run("live-page --table @predictions --out @page")
    assert (
        spark.read.parquet(f"{tmp_path}/page").where("name = 'total'").first().amount
        == n_held_out
    )

    for view in ("counters", "latest"):
        run(f"view {view} --path @{view} --follow @predictions --drain")
    run("retire --table @predictions")
    assert "retired 0 batches" in capsys.readouterr().out
    run("live-page --views @counters @latest --out @quick_page")
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quick_page")
    ) == to_sorted_tuples(spark.read.parquet(f"{tmp_path}/page"))

    run("view products --path @products --follow @predictions --store @model --drain")
    run("view products --path @products --out @by_product")
    assert (
        sum(
            row["total"]
            for row in records(spark.read.parquet(f"{tmp_path}/by_product"))
        )
        == n_held_out
    )

    run("learn --topic @topic --model @model --path @learner --drain")
    run("promote --model @model --path @learner")
    assert (tmp_path / "model" / "version=2" / "_SUCCESS").exists()

    run("roll-back --store @model")
    assert "serving version 1" in capsys.readouterr().out
    run("export-weights --model @model --to @weights")
    run("import-weights --tables @weights --model @model --buckets 64")
    assert (tmp_path / "model" / "version=3" / "weights.json").exists()

    run("score-table --csv @export --model @model --out @scored")
    scored_df = (
        spark.read.parquet(f"{tmp_path}/scored")
        .select("score", "predicted_sentiment")
        .distinct()
    )
    assert to_sorted_tuples(scored_df) == [("1", "negatif"), ("5", "positif")]


def test_load_and_incremental_merge_workflow(spark, run, export, tmp_path):
    (tmp_path / "delivery").mkdir()
    lines = [
        ",".join(HEADER),
        "3,P,U,N,0,0,4,1,S,edited",
        "777,P,U,N,0,0,4,1,S,new",
        "cut off",
    ]
    (tmp_path / "delivery" / "late.csv").write_text("\r\n".join(lines))
    run("load --csv @export --table @reviews")
    run(
        "merge --delivery @delivery --table @reviews --quarantine @quarantine --out @counts"
    )
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/counts")) == [
        ("inserted", 1),
        ("kept", 199),
        ("updated", 1),
    ]

    train_options = "--store @model --buckets 64 --format json --cleaner starsift.plans.scoring:word_pairs"
    run(f"train --reviews @reviews {train_options}")
    run(f"retrain --table @reviews --delivery @delivery {train_options} --out @verdict")
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/verdict").select("corpus_size")
    ) == [(201,), (201,)]
    run(
        "copy-results --store @model --from-format json --to @moved --format orc --out @check"
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/check").select("n_lost").distinct()
    ) == [(0,)]

    run("deploy --reviews @reviews --root @site --buckets 64")
    assert (tmp_path / "site" / "deployment=1" / "_SUCCESS").exists()


def test_publish_fails_without_holdout(run):
    with pytest.raises(SystemExit, match="no rows"):
        run("publish --store @later --topic @topic")


def test_runs_plan_by_name(run, data_dir, capsys):
    run(f"run sentiment_distribution --data {data_dir}")
    assert "Négatif" in capsys.readouterr().out
    assert all(plan.__doc__ for plan in cli.available_plans().values())
