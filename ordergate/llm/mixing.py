"""Mix sources to target weights.

The token budget flows down a tree of domain, language and source.  At each node
it is shared by the children's weights, but no child gets more than its texts can
give in ``max_epochs`` passes.  What such a child leaves goes to its siblings
first, and only what all of them can't use goes back to their parent's siblings.

Each leaf reads its texts in a seeded order of its own for every epoch: whole
epochs first, then the longest prefix of the next one that fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordergate.llm.texts import checkpointed, documents

LEVELS = ("domain", "lang", "source")
#: Target weights by level and value; all others weigh 1.
WEIGHTS = {"domain": {"note": 1.0, "article": 5.0, "longread": 4.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
#: Tokens to take, as a share of those there are.
SHARE, MAX_EPOCHS, SEED = 0.9, 4, 7
#: Texts of a leaf in one bucket of its order; prefixes are found by bucket, then inside one.
BUCKET = 1000
#: Leaves whose plan is sent to every task; with more, texts and plans meet in a shuffle.
BROADCAST_LEAVES = 50_000


def n_tokens(text: str = "text") -> Column:
    """Words of the text, one at least, so that every text has a price."""
    words = F.split(F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x09-\x0D]", " ")), " +")
    return F.size(words).cast("long")


def domain(text: str = "text") -> Column:
    """What kind of text it is, by its length in characters."""
    length = F.coalesce(F.length(text), F.lit(0))
    return F.when(length < 800, "note").when(length < 8000, "article").otherwise("longread")


def _weight(level: str, weights: dict) -> Column:
    weight = F.lit(1.0)
    for value, w in weights.get(level, {}).items():
        weight = F.when(F.col(level) == value, float(w)).otherwise(weight)
    return weight


def share_budget(leaves: DataFrame, budget: float, weights: dict, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """``leaves`` (one row per path of levels, with its ``capacity``) with the ``budget`` of each."""
    given = leaves.withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        above, path = list(levels[:depth]), list(levels[:depth + 1])
        nodes = given.groupBy(*path).agg(F.sum("capacity").alias("room"), F.first("budget").alias("above")).withColumn("weight", _weight(level, weights))
        siblings = Window.partitionBy(*(above or [F.lit(0)]))
        before = siblings.orderBy("fill", level).rowsBetween(Window.unboundedPreceding, -1)
        nodes = nodes.withColumn("fill", F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf"))))
        # In order of room per weight, a child is full if the level at which it fills up is within the budget.
        needed = F.coalesce(F.sum("room").over(before), F.lit(0.0)) + F.col("fill") * (F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        nodes = nodes.withColumn("full", needed <= F.col("above"))
        left = F.col("above") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(siblings), F.lit(0.0))
        open_ = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
        nodes = nodes.withColumn("own", F.when(F.col("full"), F.col("room")).otherwise(F.coalesce(F.try_divide(F.col("weight") * left, open_), F.lit(0.0))))
        given = given.drop("budget").join(nodes.select(*path, F.col("own").alias("budget")), path)
    return given


def _order(epoch: Column, seed: int) -> Column:
    """A text's place in an epoch, from 0 to 2**62 - 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", epoch.cast("int"), F.lit(seed)), 2)


def mix(docs: DataFrame, weights: dict = WEIGHTS, share: float = SHARE, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The chosen rows of ``docs``, with domain, n_tokens and epoch (from 1); a row comes once for each epoch that has it.

    Null languages and sources are values of their own.  Rows that share an id
    are chosen together.  Columns of ``docs`` named like the new ones are replaced.
    """
    keys = {"lang": F.coalesce(F.col("lang").cast("string"), F.lit("(none)")), "source": F.coalesce(F.col("source").cast("string"), F.lit("(none)"))}
    slim = checkpointed(docs.select("doc_id", domain().alias("domain"), *(c.alias(k) for k, c in keys.items()), n_tokens().alias("n_tokens")))
    leaves = checkpointed(slim.groupBy(*LEVELS).agg(F.count("*").alias("n"), F.sum("n_tokens").alias("tokens")))
    n_leaves, tokens = leaves.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    plan = share_budget(leaves.withColumn("capacity", (F.col("tokens") * max_epochs).cast("double")), share * tokens, weights)
    # A hair of tolerance, so that rounding doesn't cost a full epoch its last text.
    plan = plan.withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
    plan = checkpointed(plan.withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens")))
                        .withColumn("buckets", F.ceil(F.col("n") / BUCKET)).select(*LEVELS, "whole", "rest", "buckets"))
    known = F.broadcast if n_leaves <= BROADCAST_LEAVES else (lambda df: df)

    placed = slim.join(known(plan), list(LEVELS)).withColumn("at", _order(F.col("whole") + 1, seed))
    placed = placed.withColumn("bucket", F.floor(F.col("at") / F.lit(1 << 62) * F.col("buckets")))
    buckets = placed.groupBy(*LEVELS, "bucket").agg(F.sum("n_tokens").alias("tokens"), F.first("rest").alias("rest"))
    buckets = buckets.withColumn("upto", F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("bucket")))
    cut = checkpointed(buckets.filter("upto > rest").groupBy(*LEVELS).agg(F.min(F.struct("bucket", (F.col("upto") - F.col("tokens")).alias("before"))).alias("cut")))
    inside = placed.join(known(cut), list(LEVELS)).filter("bucket = cut.bucket")
    inside = inside.withColumn("upto", F.col("cut.before") + F.sum("n_tokens").over(Window.partitionBy(*LEVELS).orderBy("at")))
    # The place of the first text that no longer fits; without one, the next epoch is taken up to its end.
    ends = inside.filter("upto > rest").groupBy(*LEVELS).agg(F.min("at").alias("end"))
    plan = checkpointed(plan.join(ends, list(LEVELS), "left").select(*LEVELS, "whole", F.coalesce("end", F.lit(1 << 62)).alias("end")))

    named = {"domain": "_domain", "lang": "_lang", "source": "_source"}
    own = docs.drop("domain", "n_tokens", "epoch").withColumns({"_domain": domain(), "_lang": keys["lang"], "_source": keys["source"]})
    chosen = own.join(known(plan.withColumnsRenamed(named)), list(named.values()))
    epochs = F.col("whole") + F.when(_order(F.col("whole") + 1, seed) < F.col("end"), 1).otherwise(0)
    return chosen.withColumn("_epochs", epochs).filter("_epochs > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_epochs")))) \
        .withColumnRenamed("_domain", "domain").withColumn("n_tokens", n_tokens()).drop("_lang", "_source", "_epochs", "whole", "end")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training run reads, and in which epochs, under the target weights."""
    return mix(documents(spark, folder)).select("doc_id", "domain", "lang", "source", "n_tokens", "epoch")
