"""Tests for the corpus query CLI and for handling of deliberately corrupted text."""

import pytest
from pyspark.sql import functions as F

from studytrail.cli import main
from studytrail.llm import importance, language_id, quality_rules, simhash
from studytrail.llm.__main__ import COMMANDS
from tests.landed_files import read_parquet


def test_every_command_has_help(capsys):
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"], COMMANDS)
        assert "--data-dir" in capsys.readouterr().out


def test_save_option_writes_result_as_parquet(spark, tmp_path):
    # A synthetic chat turn.
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "hi")], ["conv_id", "turn", "role", "text"]
    )
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    data_dir = str(tmp_path)
    main(
        ["formatted_conversations", "--data-dir", data_dir, "--save", data_dir],
        COMMANDS,
    )
    (saved_row,) = read_parquet(tmp_path / "formatted_conversations")
    assert saved_row["formatted"] == "<|turn|>user<|text|>hi</s>"


def test_operators_tolerate_invalid_utf8(spark):
    docs = spark.range(1).select(F.lit(b"caf\xe9 au lait").cast("string").alias("text"))
    model = language_id.fit_language_model(docs.withColumn("lang", F.lit("fr")))
    docs = importance.with_log_weight(docs, importance.fit_log_ratios(docs, docs))
    docs = simhash.with_fingerprint(quality_rules.with_text_statistics(docs))
    row = language_id.with_language(docs, model).first()
    assert (row.lang_pred, row.n_words, row.word_chars) == ("fr", 3, 10)
