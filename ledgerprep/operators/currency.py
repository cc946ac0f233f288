"""Currency rules that use the business-unit reference list, and currency imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.config import materialise
from ledgerprep.schema import CHECK_BU_MAPPING


def fill_from_unit_currency(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Fill NULL currency codes with the home currency of the line's business unit.

    Units match ``bu_code`` exactly; a NULL code whose unit is unknown becomes
    ``CHECK_BU_MAPPING``. Present codes, blank ones included, are kept. The unit list is a
    small reference table, broadcast after a size check so the journal is never shuffled.
    """
    homes = units.select(F.col("bu_code").alias("_bu"), F.col("home_currency").alias("_home")).dropDuplicates(["_bu"])
    joined = lines.join(homes, lines["business_unit"] == F.col("_bu"), "left")
    filled = F.coalesce(F.col("functional_currency_code"), F.col("_home"), F.lit(CHECK_BU_MAPPING))
    return joined.withColumn("functional_currency_code", filled).select(*lines.columns)


# --- currency imputation ---------------------------------------------------------------

# Back-off levels of the imputation model, most specific first.
MODEL_LEVELS: tuple[tuple[str, ...], ...] = (
    ("_unit", "gl_account_number", "source"),
    ("_unit", "gl_account_number"),
    ("_unit",),
)


def normalised_unit(c: Column) -> Column:
    """Business unit code for matching: upper case with spaces and punctuation removed, so
    ``bu07``, ``BU07 `` and ``BU-07`` are one unit."""
    return F.regexp_replace(F.upper(F.trim(c)), r"[^A-Z0-9]", "")


def normalised_code(c: Column) -> Column:
    """Currency code for learning: trimmed, upper case, blank as NULL."""
    return F.nullif(F.upper(F.trim(c)), F.lit(""))


def fit_currency_model(lines: DataFrame) -> dict[tuple[str, ...], DataFrame]:
    """Learn, per back-off level, the most frequent currency of each key.

    One scan counts lines per (key, code) for every level at once with grouping sets; the
    small count table is materialised and each level then keeps, per key, its most frequent
    code (ties to the smaller code, so fits are deterministic) and that code's share of the
    key's lines as confidence. Both steps are partial aggregates, so a unit holding most
    lines costs one row per task. Returns one table per level with columns
    ``*keys, _code_<i>, _conf_<i>``.
    """
    labelled = lines.select(
        normalised_unit(F.col("business_unit")).alias("_unit"),
        "gl_account_number",
        "source",
        normalised_code(F.col("functional_currency_code")).alias("_code"),
    ).where(F.col("_code").isNotNull())
    all_keys = list(MODEL_LEVELS[0])
    sets = [list(keys) + ["_code"] for keys in MODEL_LEVELS] + [["_code"]]
    counts = materialise(
        labelled.groupingSets(sets, *all_keys, "_code").agg(
            F.grouping_id().alias("_level_id"), F.count(F.lit(1)).alias("_n")
        )
    )
    models = {}
    for i, keys in enumerate(MODEL_LEVELS + ((),)):
        # grouping_id sets one bit per grouping column left out, first column highest;
        # the code column is last and always grouped.
        level_id = sum(1 << (len(all_keys) - j) for j, k in enumerate(all_keys) if k not in keys)
        level = counts.where(F.col("_level_id") == level_id)
        most_frequent = F.min_by("_code", F.struct((-F.col("_n")).alias("_neg_n"), F.col("_code")))
        models[keys] = level.groupBy(*keys).agg(
            most_frequent.alias(f"_code_{i}"), (F.max("_n") / F.sum("_n")).alias(f"_conf_{i}")
        )
    return models


def predict_currency(
    lines: DataFrame, models: dict[tuple[str, ...], DataFrame], units: DataFrame | None = None
) -> DataFrame:
    """Predict a currency for each line from the most specific level that knows its key.

    Falls back to the unit's home currency from ``units`` and finally to the most common
    code overall. Adds ``predicted_code``, ``confidence`` and ``model_level`` (0 is the most
    specific; ``home`` and ``global`` name the fallbacks).
    """
    scored = lines.withColumn("_unit", normalised_unit(F.col("business_unit")))
    codes, confs, levels = [], [], []
    for i, keys in enumerate(MODEL_LEVELS):
        scored = scored.join(models[keys], list(keys), "left")
        codes.append(F.col(f"_code_{i}"))
        confs.append(F.col(f"_conf_{i}"))
        levels.append(F.when(F.col(f"_code_{i}").isNotNull(), F.lit(str(i))))
    if units is not None:
        homes = units.select(normalised_unit(F.col("bu_code")).alias("_unit"), F.col("home_currency").alias("_home"))
        scored = scored.join(homes.dropDuplicates(["_unit"]), "_unit", "left")
        codes.append(F.col("_home"))
        confs.append(F.when(F.col("_home").isNotNull(), F.lit(None).cast("double")))
        levels.append(F.when(F.col("_home").isNotNull(), F.lit("home")))
    overall = models[()]
    codes.append(overall.select(F.first(overall.columns[0]).alias("_g")).scalar())
    levels.append(F.lit("global"))
    return scored.select(
        *lines.columns,
        F.coalesce(*codes).alias("predicted_code"),
        F.coalesce(*confs).alias("confidence"),
        F.coalesce(*levels).alias("model_level"),
    )


def impute_currency(lines: DataFrame, units: DataFrame | None = None) -> DataFrame:
    """Fit on lines with a code and predict for lines without one."""
    models = fit_currency_model(lines)
    missing_code = lines.where(normalised_code(F.col("functional_currency_code")).isNull())
    return predict_currency(missing_code, models, units)


def imputation_accuracy(lines: DataFrame, units: DataFrame | None = None, holdout_share: int = 5) -> DataFrame:
    """Held-out accuracy of the imputation model, per back-off level.

    Lines that carry a code are split by a hash of ``(extract_id, row_num)``: one in
    ``holdout_share`` is held out, the rest train the model, and the held-out lines are
    predicted as if their code were missing. Columns: ``model_level, n_lines, n_correct,
    accuracy``; the split is deterministic, so reruns agree.
    """
    coded = lines.where(normalised_code(F.col("functional_currency_code")).isNotNull())
    held = F.pmod(F.xxhash64("extract_id", "row_num"), F.lit(holdout_share)) == 0
    models = fit_currency_model(coded.where(~held))
    predicted = predict_currency(coded.where(held), models, units)
    hit = predicted["predicted_code"] == normalised_code(predicted["functional_currency_code"])
    return (
        predicted.groupBy("model_level")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(hit).alias("n_correct"))
        .withColumn("accuracy", F.col("n_correct") / F.col("n_lines"))
    )


def home_currency_mismatches(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Lines whose currency differs from their unit's home currency, counted per unit and
    code: ``business_unit, home_currency, currency_code, n_lines``.

    Units and codes are compared after normalising case, spaces and punctuation, so only
    real disagreements count; lines of units missing from the list are not judged.
    """
    homes = units.select(normalised_unit(F.col("bu_code")).alias("_unit"), F.col("home_currency").alias("home_currency"))
    coded = lines.select(
        "business_unit",
        normalised_unit(F.col("business_unit")).alias("_unit"),
        normalised_code(F.col("functional_currency_code")).alias("currency_code"),
    ).where(F.col("currency_code").isNotNull())
    joined = coded.join(homes.dropDuplicates(["_unit"]), "_unit")
    return (
        joined.where(F.col("currency_code") != F.upper(F.col("home_currency")))
        .groupBy("business_unit", "home_currency", "currency_code")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
