"""The offer-response feature matrix and the jobs built on it.

For each shopper who received an offer: how often, whether and how much did
they buy, under every combination of the offered category, a 30/60/90-day
look-back before the offer, the offered company and the offered brand?
That is 2 x 4 x 2 x 2 = 32 filter combinations; per combination the matrix
holds the count of purchase lines, whether there was any, the amount spent
and the units bought, 128 features in all. The matrix is saved as headerless
CSV, id first, ready for model training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featgrid.operators.extractor import extract, to_long
from featgrid.functions.scalars import text_day_number
from featgrid.operators.filters import col_bound, equal, lookback, range_filter, same
from featgrid.operators.joins import attach_labels, broadcast_if_small, join_history, spread_narrow
from featgrid.operators.spec import FeatureSpec, limit_from
from featgrid.plans.common import offered_purchases
from featgrid.session import job_dir
from featgrid.plans import sqltext
from featgrid.sources import matrix_io, tables

# The offered product of the main job: category, manufacturer and brand ids.
OFFER_CATEGORY = 5824
OFFER_COMPANY = 104127141
OFFER_BRAND = 28417
# Look-back windows, in days before the offer date.
LOOKBACK_DAYS = (30, 60, 90)


def offer_spec(
    category=OFFER_CATEGORY,
    company=OFFER_COMPANY,
    brand=OFFER_BRAND,
    lookbacks=LOOKBACK_DAYS,
    functions=None,
) -> FeatureSpec:
    """The four filter groups and the 128 offer-response features.

    Groups in order: category; look-back; company; brand. Combination
    ``c = 16a + 4d + 2k + b``. Features: (count, exist) of purchase lines per
    combination, then the amount sum per combination, then the quantity sum.
    ``category``, ``company`` and ``brand`` may be values or column names
    wrapped in ``F.col`` when they come from the row (per-offer matrices).
    """
    spec = (
        FeatureSpec()
        .with_group("category", [equal("category", category)])
        .with_group("date", [lookback("date", "offerdate", n) for n in lookbacks])
        .with_group("company", [equal("company", company)])
        .with_group("brand", [equal("brand", brand)])
    )
    if functions is not None:
        return spec.with_feature("purchaseamount", functions=functions)
    return (
        spec.with_feature("purchaseamount", functions=["count", "exist"])
        .with_feature("purchaseamount", functions=["sum"])
        .with_feature("purchasequantity", functions=["sum"])
    )


def offer_matrix_wide(spark: SparkSession, base_dir: str, fill: bool = True, spec: FeatureSpec | None = None) -> DataFrame:
    """The wide matrix: ``id`` then ``feature_00000`` .. ``feature_00127``."""
    spec = spec or offer_spec()
    spec.check_width(limit_from(spark))
    return extract(offered_purchases(spark, base_dir), spec, "id", fill=fill)


def matrix_fields(spec: FeatureSpec, id_col: str = "id") -> list[tuple[str, T.DataType]]:
    """Positional schema of a saved matrix of ``spec``: the id, then each feature's type."""
    fields: list[tuple[str, T.DataType]] = [(id_col, T.LongType())]
    for f in spec.features():
        if f.function.name in ("count", "countDistinct"):
            fields.append((f.name, T.LongType()))
        elif f.function.name == "exist":
            fields.append((f.name, T.IntegerType()))
        else:
            fields.append((f.name, T.DoubleType()))
    return fields


def save_offer_matrix(spark: SparkSession, base_dir: str, out_dir: str, num_files: int | None = None) -> DataFrame:
    """Compute the matrix, save it as headerless CSV and return it read back by position."""
    spec = offer_spec()
    matrix_io.write_matrix_csv(offer_matrix_wide(spark, base_dir, spec=spec), out_dir, num_files)
    return matrix_io.read_matrix_csv(spark, out_dir, matrix_io.positional_schema(matrix_fields(spec)))


def offer_feature_matrix(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the 128-feature matrix as headerless CSV; rows are (id, feature, value) of the saved file."""
    saved = save_offer_matrix(spark, base_dir, out_dir or job_dir(spark, "offer_feature_matrix"))
    return to_long(saved, ["id"])


def feature_matrix_csv_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The matrix written as headerless CSV and read back with a positional schema, failing fast."""
    saved = save_offer_matrix(spark, base_dir, out_dir or job_dir(spark, "feature_matrix_csv_roundtrip"))
    return to_long(saved, ["id"])


def full_grid_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """All six default functions of the amount over the 32 combinations: 192 features, long form."""
    spec = offer_spec(functions=["all"])
    return to_long(offer_matrix_wide(spark, base_dir, spec=spec), ["id"])


def unfilled_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 128 features without the zero fill: an empty combination is NULL, long form."""
    return to_long(offer_matrix_wide(spark, base_dir, fill=False), ["id"])


def feature_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each matrix column means: combination, function, source and active filters.

    Reads only the schemas of the inputs. Fails when a column the declaration
    uses is missing from them, or when the declaration is wider than the
    configured feature limit, before any row is read.
    """
    spec = offer_spec()
    spec.check_width(limit_from(spark))
    fields = {}
    for name in ("purchases", "offer_history"):
        for f in spark.read.parquet(tables.table_path(base_dir, name)).schema.fields:
            fields.setdefault(f.name, f.dataType)
    empty = spark.createDataFrame([], T.StructType([T.StructField(n, t) for n, t in fields.items()]))
    used = [F.col(s) for s in sorted(spec.source_columns())]
    used += [flt.column for d in spec.declarations for combo in d.combinations for flt in combo]
    empty.select(*used).schema  # analysis only: raises when a column is missing
    return spec.dictionary(spark)


def _labelled(spark: SparkSession, base_dir: str, wide: DataFrame) -> DataFrame:
    history = tables.offer_history(spark, base_dir).select(
        F.col("shopperid").alias("id"),
        F.when(F.col("repeater") == "t", 1).when(F.col("repeater") == "f", 0).cast("int").alias("label"),
    )
    return attach_labels(wide, history)


def save_training_matrix(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Save the labelled training matrix (id, 128 features, label) as headerless CSV and read it back."""
    spec = offer_spec()
    labelled = _labelled(spark, base_dir, offer_matrix_wide(spark, base_dir, spec=spec))
    matrix_io.write_matrix_csv(labelled, out_dir)
    schema = matrix_io.positional_schema(matrix_fields(spec) + [("label", T.IntegerType())])
    return matrix_io.read_matrix_csv(spark, out_dir, schema)


def training_matrix_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The repeater label attached to the matrix, saved as headerless CSV: rows (id, feature, value, label)."""
    saved = save_training_matrix(spark, base_dir, out_dir or job_dir(spark, "training_matrix_export"))
    return to_long(saved, ["id", "label"]).select("id", "feature", "value", "label")


def feature_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature column: matrix rows, and rows where it is not zero.

    One pass over the wide matrix with a non-zero count per column (partial
    counts per task, one row out), unpivoted only at the end, so the matrix is
    never exploded into a row per (shopper, feature).
    """
    wide = offer_matrix_wide(spark, base_dir)
    features = [c for c in wide.columns if c != "id"]
    counts = wide.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c) != 0).alias(c) for c in features],
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in features)
    return counts.select(F.expr(f"stack({len(features)}, {pairs}) AS (feature, nonzero)"), "rows").select(
        "feature", "rows", "nonzero"
    )


def monotone_pairs(spec: FeatureSpec, declaration: int = 0) -> list[tuple[int, int]]:
    """(c, c') pairs where c' picks the filters of c except one dropped."""
    combos = spec.declarations[declaration].combinations
    index = {frozenset(f.key for f in combo): i for i, combo in enumerate(combos)}
    pairs = []
    for i, combo in enumerate(combos):
        keys = frozenset(f.key for f in combo)
        for f in combo:
            j = index.get(keys - {f.key})
            if j is not None:
                pairs.append((i, j))
    return pairs


def feature_matrix_invariants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of violations of the laws every correct matrix keeps; all but ``rows`` must be 0.

    One row: rows, duplicate ids, (row, c) pairs whose exist flag disagrees
    with count > 0, pairs with a zero count but a non-zero amount sum, and
    (row, c, c') triples where dropping a filter lowered the count.
    """
    spec = offer_spec()
    wide = offer_matrix_wide(spark, base_dir, spec=spec)
    n = len(spec.declarations[0].combinations)
    count = [F.col("feature_%05d" % (2 * c)) for c in range(n)]
    exist = [F.col("feature_%05d" % (2 * c + 1)) for c in range(n)]
    amount = [F.col("feature_%05d" % (2 * n + c)) for c in range(n)]

    def tally(conds):
        return sum((F.when(cond, 1).otherwise(0) for cond in conds), F.lit(0))

    per_row = wide.select(
        "id",
        tally([exist[c] != (count[c] > 0).cast("int") for c in range(n)]).alias("bad_exist"),
        tally([(count[c] == 0) & (amount[c] != 0) for c in range(n)]).alias("bad_empty_sum"),
        tally([count[j] < count[i] for i, j in monotone_pairs(spec)]).alias("bad_monotone"),
    )
    return per_row.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("duplicate_ids"),
        F.sum("bad_exist").cast("long").alias("bad_exist"),
        F.sum("bad_empty_sum").cast("long").alias("bad_empty_sum"),
        F.sum("bad_monotone").cast("long").alias("bad_monotone"),
    ).select(
        "rows",
        "duplicate_ids",
        F.coalesce("bad_exist", F.lit(0).cast("long")).alias("bad_exist"),
        F.coalesce("bad_empty_sum", F.lit(0).cast("long")).alias("bad_empty_sum"),
        F.coalesce("bad_monotone", F.lit(0).cast("long")).alias("bad_monotone"),
    )


def combination_letters(c: int) -> tuple[int, int, int, int]:
    """(a, d, k, b) of combination ``c = 16a + 4d + 2k + b``."""
    return c // 16, (c // 4) % 4, (c // 2) % 2, c % 2



def _offer_conditions() -> list[str]:
    return sqltext.grid(
        [
            [f"category = {OFFER_CATEGORY}"],
            [f"day > offer_day - {n}" for n in LOOKBACK_DAYS],
            [f"company = {OFFER_COMPANY}"],
            [f"brand = {OFFER_BRAND}"],
        ]
    )


def _offer_exprs(fill: bool = True) -> list[str]:
    conds = _offer_conditions()
    if fill:
        pairs = [e for c in conds for e in (sqltext.count_(c), sqltext.exist_(c))]
        return pairs + [sqltext.sum_(c) for c in conds] + [sqltext.sum_(c, "purchasequantity") for c in conds]
    pairs = []
    for c in conds:
        n = f"CASE WHEN COUNT(*) FILTER (WHERE {c}) > 0 THEN COUNT(purchaseamount) FILTER (WHERE {c}) END"
        pairs += [n, f"CAST(({n}) > 0 AS INTEGER)"]
    return pairs + [sqltext.sum_(c, fill=False) for c in conds] + [sqltext.sum_(c, "purchasequantity", fill=False) for c in conds]


# The 128 offer-response features per shopper, one filtered aggregate each, in long form.
OFFER_FEATURE_MATRIX_SQL = sqltext.long_select(_offer_exprs())

# The same matrix without the zero fill.
UNFILLED_FEATURE_MATRIX_SQL = sqltext.long_select(_offer_exprs(fill=False), include_nulls=True)

# The six default functions of the amount over the 32 combinations.
FULL_GRID_FEATURES_SQL = sqltext.long_select(
    [
        e
        for c in _offer_conditions()
        for e in (
            sqltext.count_(c),
            sqltext.agg_("MAX", c),
            sqltext.agg_("AVG", c),
            sqltext.agg_("MIN", c),
            sqltext.sum_(c),
            sqltext.agg_("SUM", c, "DISTINCT amount"),
        )
    ]
)


def per_offer_spec(lookbacks=LOOKBACK_DAYS) -> FeatureSpec:
    """The 128 features with category, company and brand compared to the row's own offer."""
    return (
        FeatureSpec()
        .with_group("category", [same("category", "offer_category")])
        .with_group("date", [lookback("date", "offerdate", n) for n in lookbacks])
        .with_group("company", [same("company", "offer_company")])
        .with_group("brand", [same("brand", "offer_brand")])
        .with_feature("purchaseamount", functions=["count", "exist"])
        .with_feature("purchaseamount", functions=["sum"])
        .with_feature("purchasequantity", functions=["sum"])
    )


def per_offer_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every offer, the 128 features of its shoppers, filters taken from that offer.

    All offers are evaluated in one pass: each purchase row carries its
    shopper's offer attributes (the catalogue is broadcast after a bounded
    size check), and the entity is the pair (offer, id).
    """
    catalogue = broadcast_if_small(
        tables.offers(spark, base_dir).select(
            "offer",
            F.col("category").alias("offer_category"),
            F.col("company").alias("offer_company"),
            F.col("brand").alias("offer_brand"),
        )
    )
    history = tables.offer_history(spark, base_dir).join(catalogue, "offer", "inner")
    purchases = spread_narrow(tables.purchases(spark, base_dir))
    joined = join_history(purchases, history, ["offer", "offerdate", "offer_category", "offer_company", "offer_brand"])
    wide = extract(joined, per_offer_spec(), ["offer", "id"])
    return to_long(wide, ["offer", "id"])


_PER_OFFER_CONDS = sqltext.grid(
    [
        ["category = offer_category"],
        [f"day > offer_day - {n}" for n in LOOKBACK_DAYS],
        ["company = offer_company"],
        ["brand = offer_brand"],
    ]
)

# Per (offer, shopper): the 128 features with the offer's own category, company and brand.
PER_OFFER_FEATURE_MATRIX_SQL = (
    sqltext.JOINED_PER_OFFER_CTE
    + ", wide AS (\n"
    + sqltext.wide_select(
        [
            f"CAST({e} AS DOUBLE)"
            for e in [x for c in _PER_OFFER_CONDS for x in (sqltext.count_(c), sqltext.exist_(c))]
            + [sqltext.sum_(c) for c in _PER_OFFER_CONDS]
            + [sqltext.sum_(c, "purchasequantity") for c in _PER_OFFER_CONDS]
        ],
        id_col="offer, id",
    )
    + "\n)\nSELECT offer, id, feature, value FROM wide UNPIVOT (value FOR feature IN ("
    + ", ".join(f"feature_{i:05d}" for i in range(128))
    + "))"
)


# Per feature of the 128-feature matrix: rows, and rows where it is not zero.
FEATURE_COVERAGE_REPORT_SQL = f"""SELECT feature, COUNT(*) AS rows, COUNT(*) FILTER (WHERE value <> 0) AS nonzero
FROM ({OFFER_FEATURE_MATRIX_SQL}) m
GROUP BY feature"""

# A correct matrix has one row per offered shopper with purchases and breaks no law.
FEATURE_MATRIX_INVARIANTS_SQL = """SELECT COUNT(DISTINCT p.id) AS rows, CAST(0 AS BIGINT) AS duplicate_ids, CAST(0 AS BIGINT) AS bad_exist,
       CAST(0 AS BIGINT) AS bad_empty_sum, CAST(0 AS BIGINT) AS bad_monotone
FROM purchases p JOIN offer_history h ON p.id = h.shopperid"""

# The 128 features of each offered shopper beside the repeater label.
TRAINING_MATRIX_EXPORT_SQL = f"""SELECT m.id, m.feature, m.value, CASE h.repeater WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS label
FROM ({OFFER_FEATURE_MATRIX_SQL}) m JOIN offer_history h ON m.id = h.shopperid"""


def offer_recency_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from the last purchase of the offered category, company and brand to the offer day.

    Per offered shopper (whose offer is in the catalogue and who has
    purchases): for each of the offer's category, company and brand, the
    number of days between the latest strictly earlier purchase of it and the
    offer date, and the same for any purchase; NULL when there is none.
    Columns feature_00000 to feature_00003 in the order category, company,
    brand, any.
    """
    catalogue = broadcast_if_small(
        tables.offers(spark, base_dir).select(
            "offer",
            F.col("category").alias("offer_category"),
            F.col("company").alias("offer_company"),
            F.col("brand").alias("offer_brand"),
        )
    )
    history = tables.offer_history(spark, base_dir).join(catalogue, "offer", "inner")
    purchases = spread_narrow(tables.purchases(spark, base_dir))
    joined = join_history(purchases, history, ["offerdate", "offer_category", "offer_company", "offer_brand"])
    joined = joined.withColumn("purchase_day", text_day_number("date"))
    before = range_filter("date", high=col_bound("offerdate"), key=text_day_number)
    spec = (
        FeatureSpec()
        .with_group("before", [before])
        .with_group(
            "offered",
            [same("category", "offer_category"), same("company", "offer_company"), same("brand", "offer_brand")],
        )
        .with_feature("purchase_day", functions=["max"])
    )
    latest = extract(joined, spec, "id", fill=False)
    offer_day = tables.offer_history(spark, base_dir).select(
        F.col("shopperid").alias("id"), text_day_number("offerdate").alias("_offer_day")
    )
    # Combinations: before and each offered attribute, then before alone (any purchase).
    return latest.join(offer_day, "id", "inner").select(
        "id",
        *[(F.col("_offer_day") - F.col(f"feature_{c:05d}")).alias(f"feature_{c:05d}") for c in range(4)],
    )


# Days since the last earlier purchase of the offer's category, company and brand, and of anything.
OFFER_RECENCY_FEATURES_SQL = (
    sqltext.JOINED_PER_OFFER_CTE
    + """
SELECT id,
  MIN(offer_day - day) FILTER (WHERE day < offer_day AND category = offer_category) AS feature_00000,
  MIN(offer_day - day) FILTER (WHERE day < offer_day AND company = offer_company) AS feature_00001,
  MIN(offer_day - day) FILTER (WHERE day < offer_day AND brand = offer_brand) AS feature_00002,
  MIN(offer_day - day) FILTER (WHERE day < offer_day) AS feature_00003
FROM joined GROUP BY id"""
)


# Look-back windows, in days, for grouping shoppers by their last purchase of the offered brand.
RECENCY_WINDOWS = (30, 60, 90)


def offer_repeat_rates_by_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per offer and recency window: shoppers, repeaters and repeat rate.

    ``within_days`` is the smallest window n (30, 60 or 90 days) that holds a
    purchase of the offered brand strictly before the offer day, else 0 (no
    such purchase in the last 90 days, or none at all). Shoppers whose offer
    is not in the catalogue are left out.
    """
    recency = offer_recency_features(spark, base_dir).select("id", F.col("feature_00002").alias("brand_days"))
    catalogue = broadcast_if_small(tables.offers(spark, base_dir).select("offer"))
    shoppers = tables.offer_history(spark, base_dir).join(catalogue, "offer", "inner").select(
        F.col("shopperid").alias("id"), "offer", "repeater"
    )
    within = F.lit(0)
    for n in reversed(RECENCY_WINDOWS):
        within = F.when(F.col("brand_days") < n, F.lit(n)).otherwise(within)
    rated = shoppers.join(recency, "id", "left").withColumn("within_days", within.cast("int"))
    return rated.groupBy("offer", "within_days").agg(
        F.count(F.lit(1)).alias("shoppers"),
        F.count_if(F.col("repeater") == "t").alias("repeaters"),
    ).withColumn("repeat_rate", F.col("repeaters") / F.col("shoppers"))


# Repeat rates per offer by the window of the last earlier purchase of the offered brand.
OFFER_REPEAT_RATES_BY_RECENCY_SQL = r"""WITH last_brand AS (
  SELECT h.shopperid, MIN(CAST(h.offerdate AS DATE) - TRY_CAST(trim(p.date) AS DATE)) AS brand_days
  FROM offer_history h JOIN offers o ON h.offer = o.offer JOIN purchases p ON p.id = h.shopperid
  WHERE p.brand = o.brand
    AND regexp_full_match(trim(p.date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(trim(p.date) AS DATE) < CAST(h.offerdate AS DATE)
  GROUP BY h.shopperid
), rated AS (
  SELECT h.offer, h.repeater,
         CASE WHEN l.brand_days < 30 THEN 30 WHEN l.brand_days < 60 THEN 60 WHEN l.brand_days < 90 THEN 90 ELSE 0 END AS within_days
  FROM offer_history h JOIN offers o ON h.offer = o.offer LEFT JOIN last_brand l ON l.shopperid = h.shopperid
)
SELECT offer, CAST(within_days AS INTEGER) AS within_days, COUNT(*) AS shoppers, COUNT(*) FILTER (WHERE repeater = 't') AS repeaters,
       (COUNT(*) FILTER (WHERE repeater = 't')) / COUNT(*) AS repeat_rate
FROM rated GROUP BY offer, within_days"""
