"""Do learned models of next month's returns beat simple ones? Tried on months they have not seen.

Each month, three models learn from all companies' standings and returns in earlier months, and then predict
the month: the mean return, least squares on every feature, and a regression tree. How deep the tree may
grow is chosen each time by how the depths did on the months before, each predicted from those before it, so
nothing ever learns from its own future.

Standings and returns are one row per company and month, small beside the features and prices they come
from. They are written once; all models read that table.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake import store
from pitlake.operators.crosssection import spearman
from pitlake.operators.regression import moments, pooled, solve
from pitlake.plans.premia import CONSTANT, standings
from pitlake.plans.research import monthly_forward_returns

MIN_MONTHS = 6  # with returns, before the first month that is reported
FIRST_TRIAL = 3  # months before the first one that depths are tried on
DEPTHS = (1, 3, 6)
BINS = 64
FITS_AT_ONCE = 4
RESULT = ("test_month date, n_train bigint, n_test bigint, rmse_mean double, rmse_linear double, rmse_trees double, "
          "ic_linear double, ic_trees double")


def standings_and_returns(features: DataFrame, closes: DataFrame, universe: DataFrame, start, end, names: list[str],
                          inputs: list[str]) -> DataFrame:
    """``month, ticker, y`` and the standing in each of ``names``, in a column named by ``inputs``."""
    scores = standings(features, universe, start, end, names).toDF("rebalance_date", "ticker", *inputs)
    returns = monthly_forward_returns(closes, universe, start, end).where("fwd_ret is not null")
    pairs = scores.join(returns, ["rebalance_date", "ticker"]).select(
        F.col("rebalance_date").alias("month"), "ticker", F.col("fwd_ret").alias("y"), *inputs)
    return store.write_table(pairs, "standings_and_returns")


def tree_at_depths(model: DecisionTreeRegressionModel, inputs: list[str], depths: tuple[int, ...]) -> list[Column]:
    """What the tree predicts from the columns ``inputs`` when cut off at each of ``depths``. Trees grow level by
    level, so a deep tree cut off at a depth is the tree that would have been grown to that depth."""
    def rule(node, depth: int) -> str:
        if depth == 0 or node.getClass().getSimpleName() == "LeafNode":
            return f"double('{node.prediction()!r}')"
        split = node.split()
        return (f"if({inputs[split.featureIndex()]} <= double('{split.threshold()!r}'), "
                f"{rule(node.leftChild(), depth - 1)}, {rule(node.rightChild(), depth - 1)})")

    root = model._call_java("rootNode")
    return [F.expr(rule(root, depth)) for depth in depths]


def tree_predictions(pairs: DataFrame, inputs: list[str], months: list) -> DataFrame:
    """``month, ticker, y, depth, trees``: every month from the FIRST_TRIAL-th on, predicted at every depth
    from the months before it. One tree a month is grown, to the greatest depth."""
    rows = store.checkpoint(VectorAssembler(inputCols=inputs, outputCol="x").transform(pairs).select("month", "y", "x"))

    def predict(month) -> DataFrame:
        model = DecisionTreeRegressor(featuresCol="x", labelCol="y", maxDepth=max(DEPTHS), maxBins=BINS,
                                      seed=1).fit(rows.where(F.col("month") < F.lit(month)))
        each = F.explode(F.array(*[F.struct(F.lit(depth).alias("depth"), trees.alias("trees"))
                                   for depth, trees in zip(DEPTHS, tree_at_depths(model, inputs, DEPTHS))]))
        return pairs.where(F.col("month") == F.lit(month)).select("month", "ticker", "y", each.alias("_t")).select(
            "month", "ticker", "y", "_t.depth", "_t.trees")

    with ThreadPool(FITS_AT_ONCE) as pool:
        parts = pool.map(inheritable_thread_target(pairs.sparkSession)(predict), months[FIRST_TRIAL:])
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return store.write_table(out, "tree_predictions")


def best_depths(predictions: DataFrame) -> DataFrame:
    """``month, depth``: the depth with the smallest error over the months before; ties go to the shallower."""
    errors = predictions.groupBy("month", "depth").agg(
        F.sum(F.pow(F.col("trees") - F.col("y"), 2)).alias("error"))
    # One row per month and depth.
    before = Window.partitionBy("depth").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    so_far = errors.select("month", "depth", F.sum("error").over(before).alias("error")).where("error is not null")
    return so_far.groupBy("month").agg(F.min_by("depth", F.struct("error", "depth")).alias("depth"))


def _rmse(prediction: str) -> Column:
    return F.sqrt(F.avg(F.pow(F.col(prediction) - F.col("y"), 2)))


def compare_return_models(features: DataFrame, closes: DataFrame, universe: DataFrame, start, end) -> DataFrame:
    """Errors and rank correlations per month that has MIN_MONTHS earlier ones with returns. Least squares gives
    nulls where its coefficients are not unique."""
    nothing = features.sparkSession.createDataFrame([], RESULT)
    names = sorted(r[0] for r in features.select("feature_name").distinct().collect() if r[0] is not None)
    if not names:
        return nothing
    inputs = [f"x{i}" for i in range(len(names))]  # a feature's own name may be no plain column name
    pairs = standings_and_returns(features, closes, universe, start, end, names, inputs)
    months = sorted(r[0] for r in pairs.select("month").distinct().collect())
    tests = months[MIN_MONTHS:]
    if not tests:
        return nothing

    later = F.explode(F.filter(F.array(*map(F.lit, tests)), lambda t: t > F.col("month")))
    # Each month is summed up once; what was known at a later month is put together from those sums.
    by_month = store.checkpoint(moments(pairs, ["month"], "y", inputs))
    known = store.checkpoint(pooled(by_month.withColumn("test_month", later), ["test_month"], len(inputs)))
    means = known.select("test_month", F.col("_n").alias("n_train"), F.col("_y").alias("mean"))
    lines = solve(known, ["test_month"], inputs, len(inputs) + 1)
    linear = F.col(f"line.{CONSTANT}")
    for x in inputs:
        linear = linear + F.col(f"line.{x}") * F.col(f"p.{x}")

    trees = tree_predictions(pairs, inputs, months)
    chosen = trees.join(best_depths(trees), ["month", "depth"]).select("month", "ticker", "trees")
    tested = store.checkpoint(
        pairs.alias("p").join(means, F.col("p.month") == F.col("test_month"))
        .join(lines.alias("line"), F.col("p.month") == F.col("line.test_month"), "left")
        .join(chosen.alias("c"), (F.col("p.month") == F.col("c.month")) & (F.col("p.ticker") == F.col("c.ticker")))
        .select("p.month", "p.y", "n_train", "mean", linear.alias("linear"), "c.trees"))
    out = tested.groupBy("month").agg(
        F.max("n_train").alias("n_train"), F.count("*").alias("n_test"), _rmse("mean").alias("rmse_mean"),
        _rmse("linear").alias("rmse_linear"), _rmse("trees").alias("rmse_trees"))
    for model in ("linear", "trees"):
        ic = spearman(tested, ["month"], model, "y", min_pairs=2)
        out = out.join(ic.select("month", F.col("ic").alias(f"ic_{model}")), "month", "left")
    return out.withColumnRenamed("month", "test_month")
