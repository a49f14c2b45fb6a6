"""End-to-end CLI tests, from a synthetic image directory to an evaluation report."""

import pytest

from inkstream.cli import main
from tests.support import made_up


@pytest.fixture(scope="module")
def images(tmp_path_factory):
    image_dir = tmp_path_factory.mktemp("images")
    for split, seeds in (("train", range(12)), ("test", range(50, 53))):
        for label, class_name in enumerate("ABC"):
            (image_dir / split / class_name).mkdir(parents=True)
            for seed in seeds:
                (image_dir / split / class_name / f"{seed}.png").write_bytes(
                    made_up.make_glyph_png(label, seed)
                )
    return str(image_dir)


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(name, *arguments):
        main([name, *map(str, arguments), "--output", str(tmp_path / name), "--quiet"])
        return capsys.readouterr().out.strip()

    return run_command


def test_publish_train_and_evaluate_write_report_and_images(images, run, tmp_path):
    input_args = (
        "--lines",
        run("publish", "--images", images, "--batch-size", 1, "--shuffle-seed", 1),
    )
    run(
        "train",
        *input_args,
        "--model",
        "linear",
        "--files-per-trigger",
        1,
        "--interval",
        1,
        "--previews",
    )
    model_args = ("--model", "linear", "--checkpoints", tmp_path / "train/checkpoints")
    report = run(
        "evaluate", *input_args, *model_args, "--num-samples", 0, "--galleries"
    ).splitlines()
    assert (tmp_path / "evaluate/test-scores-64.txt").read_text().splitlines() == report
    assert float(report[1].removeprefix("Test Loss: ")) < 3
    assert [sum(map(int, line.split())) for line in report[6:10]] == [3, 3, 3, 0]
    assert len(list(tmp_path.glob("train/images/train_image_*.png"))) == 36
    assert list(tmp_path.glob("evaluate/images/predicted_class_*.png"))


def test_watch_mode_stops_after_max_epochs(spark, images, run, tmp_path):
    lines_dir = run(
        "publish", "--images", images, "--batch-size", 6, "--lines-per-file", 1
    )
    single_epoch_args = (
        "--max-epochs",
        1,
        "--num-samples",
        64,
        "--files-per-trigger",
        1,
        "--interval",
        1,
    )
    run(
        "train",
        "--lines",
        lines_dir,
        "--model",
        "linear",
        "--watch",
        *single_epoch_args,
    )
    assert spark.read.parquet(str(tmp_path / "train/history")).count() == 2
    tags_df = (
        spark.read.parquet(str(tmp_path / "train/checkpoints")).select("tag").distinct()
    )
    assert {row.tag for row in tags_df.collect()} == {"epoch-1", "final"}


def test_ingest_fit_and_classify(spark, images, run, tmp_path):
    assert (
        spark.read.parquet(
            f"{run('ingest', '--images', images)}/verdict=accepted"
        ).count()
        == 45
    )
    report = run(
        "fit",
        "--images",
        images,
        "--model",
        "linear",
        "--steps-per-epoch",
        6,
        "--max-epochs",
        2,
    )
    assert report.startswith("Test Accuracy: 1.0\n")
    output_dir = run(
        "classify",
        "--images",
        images,
        "--model",
        "linear",
        "--checkpoints",
        tmp_path / "fit/checkpoints",
    )
    assert (
        spark.read.parquet(output_dir).filter("predicted_class = folder_class").count()
        == 45
    )
