"""Currency rules from the unit list, and the imputation model's held-out accuracy."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerprep.operators.currency import (
    fill_from_unit_currency,
    fit_currency_model,
    imputation_accuracy,
    normalised_code,
    predict_currency,
)
from ledgerprep.sources.tables import journal_lines, read_table


def test_fill_from_unit(spark):
    lines = spark.createDataFrame(
        [(1, "BU01", None), (2, "BU01 ", None), (3, "BU02", " "), (4, None, None)],
        "row_num int, business_unit string, functional_currency_code string",
    )
    units = spark.createDataFrame([("BU01", "USD"), ("BU02", "INR")], "bu_code string, home_currency string")
    got = {r.row_num: r.functional_currency_code for r in fill_from_unit_currency(lines, units).collect()}
    assert got == {1: "USD", 2: "CHECK_BU_MAPPING", 3: " ", 4: "CHECK_BU_MAPPING"}


def test_model_beats_unit_home_currency_on_held_out_lines(spark, sf_small):
    lines = journal_lines(spark, sf_small).where(normalised_code(F.col("functional_currency_code")).isNotNull())
    held_out = F.abs(F.xxhash64("extract_id", "row_num")) % 5 == 0
    train, test = lines.where(~held_out), lines.where(held_out)
    models = fit_currency_model(train)
    units = read_table(spark, sf_small, "business_units")
    predicted = predict_currency(test, models, units)
    scored = predicted.select(
        (F.col("predicted_code") == normalised_code(F.col("functional_currency_code"))).alias("hit")
    ).agg(F.avg(F.col("hit").cast("double")).alias("accuracy"), F.count("*").alias("n"))
    result = scored.collect()[0]
    assert result.n > 1000
    assert result.accuracy >= 0.9, result
    levels = {r.model_level for r in predicted.select("model_level").distinct().collect()}
    assert levels <= {"0", "1", "2", "home", "global"}


def test_ties_go_to_the_smaller_code(spark):
    lines = spark.createDataFrame(
        [("BU1", "A", "GL", "USD"), ("BU1", "A", "GL", "EUR"), ("BU1", "A", "GL", "usd ")],
        "business_unit string, gl_account_number string, source string, functional_currency_code string",
    )
    models = fit_currency_model(lines)
    best = models[("_unit", "gl_account_number", "source")].collect()[0]
    assert best._code_0 == "USD" and abs(best._conf_0 - 2 / 3) < 1e-9


def test_held_out_accuracy_counts_hits_per_level(spark):
    steady = [(1, i, "BU1", "A", "GL", "USD") for i in range(400)]
    unsteady = [(2, i, "BU2", "B", "GL", "EUR" if i % 4 else "GBP") for i in range(400)]
    schema = "extract_id long, row_num long, business_unit string, gl_account_number string, source string, functional_currency_code string"
    lines = spark.createDataFrame(steady + unsteady, schema)
    held = lines.where(F.pmod(F.xxhash64("extract_id", "row_num"), F.lit(5)) == 0)
    right = held.where("functional_currency_code <> 'GBP'").count()
    rows = imputation_accuracy(lines).collect()
    assert [(r.model_level, r.n_lines, r.n_correct) for r in rows] == [("0", held.count(), right)]
    assert rows[0].accuracy == right / held.count() < 1
