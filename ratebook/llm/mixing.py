"""Sampling rates that bring a corpus to target shares of its domains.

A classifier learned from a labelled table gives every document a probability for each domain.
Non-negative rates are then fitted so that the expected tokens of every domain match its
target. Everything is DataFrame expressions; only sums per domain come to the driver.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.common import checkpointed, read_documents

# Labelled rows that are learned from, at most, and buckets that words are hashed into.
LABELLED_ROWS = 10_000
WORD_BUCKETS = 4096
# Words of a text depend on each other; longer texts count as this many independent words.
INDEPENDENT_WORDS = 25
MAX_STEPS = 40
TOLERANCE = 1e-4
MISSED_SHARE = 0.01  # a gap between a domain's share and its target that is reported
SEPARATORS = r"[\x20\x09-\x0D]+"
# Token shares the corpus is brought to: good text by language, and all that is labelled poor.
LANGUAGES = {"en": 0.58, "de": 0.15, "fr": 0.14, "es": 0.11}
TARGETS = {**LANGUAGES, "poor": 0.02}


def _words(docs: DataFrame, *columns: str) -> DataFrame:
    """A row for each word with its position (null for a text without words) and bucket."""
    words = F.filter(F.split("text", SEPARATORS), lambda word: word != "")
    return docs.select(*columns, F.posexplode_outer(words).alias("at", "word")).select(
        *columns, "at", F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS)).alias("bucket"))


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str],
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text_key``, ``tokens`` and a probability ``p0``, ``p1``, ... of each domain.

    ``labelled`` has the columns ``id_col`` and ``domain``; at most ``LABELLED_ROWS`` of its
    rows, chosen by a hash of the id, are learned from by naive Bayes over hashed words. A text
    without words gets the domains' shares among the labels. Equal rows give one row.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                        F.col(text_col).alias("text"))
    chosen = labelled.where(F.col("domain").isin(domains)).select(
        F.col(id_col).alias("id"), "domain").orderBy(F.xxhash64("id")).limit(LABELLED_ROWS)
    known = checkpointed(_words(texts.join(F.broadcast(chosen), "id"), "id", "domain").groupBy(
        "domain", "bucket").agg(F.count("at").alias("words"),
                                F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("docs")))
    totals = {row["domain"]: row for row in known.groupBy("domain").agg(
        F.sum("words").alias("words"), F.sum("docs").alias("docs")).collect()}
    n_docs = sum(row["docs"] for row in totals.values())

    def of(domain: str, what: str) -> float:
        return float(totals[domain][what]) if domain in totals else 0.0

    buckets = docs.sparkSession.range(WORD_BUCKETS).withColumnRenamed("id", "bucket")
    weights = buckets.join(known.groupBy("bucket").pivot("domain", domains).agg(F.sum("words")),
                           "bucket", "left").select("bucket", *[
        F.log((F.coalesce(F.col(f"`{domain}`"), F.lit(0)) + 0.5)
              / F.lit(of(domain, "words") + WORD_BUCKETS / 2)).alias(f"w{i}")
        for i, domain in enumerate(domains)])
    scored = _words(texts, "id", "text_key").join(F.broadcast(weights), "bucket", "left").groupBy(
        "id", "text_key").agg((F.coalesce(F.max("at") + 1, F.lit(0))).alias("tokens"),
                              *[F.coalesce(F.avg(f"w{i}"), F.lit(0.0)).alias(f"s{i}")
                                for i in range(len(domains))])
    counted = F.least("tokens", F.lit(INDEPENDENT_WORDS))
    priors = [(of(domain, "docs") + 0.5) / (n_docs + len(domains) / 2) for domain in domains]
    scored = scored.select("id", "text_key", "tokens", *[
        (F.log(F.lit(prior)) + F.col(f"s{i}") * counted).alias(f"s{i}")
        for i, prior in enumerate(priors)])
    scores = [F.col(f"s{i}") for i in range(len(domains))]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    scored = scored.withColumn("best", best)
    whole = sum((F.exp(score - F.col("best")) for score in scores), F.lit(0.0))
    return scored.withColumn("whole", whole).select("id", "text_key", "tokens", *[
        (F.exp(score - F.col("best")) / F.col("whole")).alias(f"p{i}")
        for i, score in enumerate(scores)])


def fitted_rate(rows: DataFrame, shares: list[float], least: float = 0.0) -> Column:
    """The rate, at least ``least``, of each row of ``domain_posteriors`` as an expression.

    Minimises the squared gaps between expected and target tokens of the domains, each over the
    domain's tokens, by projected gradient steps from a rate of 1. In that measure steps of
    length 1 always descend. The target total is today's, or if no rate may fall under
    ``least``, what the most overweight domain then needs. Targets can be out of reach, for
    example of a domain without documents; a warning then tells the largest gap.
    """
    ps = [F.col(f"p{i}") for i in range(len(shares))]
    masses = [mass or 0.0 for mass in rows.agg(*[F.sum(p * F.col("tokens")) for p in ps]).first()]
    total = max([sum(masses), *(least * mass / share for mass, share in zip(masses, shares)
                                if share > 0)])
    goals = [total * share for share in shares]
    rate, now = F.lit(1.0), masses
    for _ in range(MAX_STEPS):
        slopes = [(have - goal) / mass if mass else 0.0
                  for have, goal, mass in zip(now, goals, masses)]
        rate = F.greatest(F.lit(least), rate - sum(
            (p * F.lit(slope) for p, slope in zip(ps, slopes)), F.lit(0.0)))
        before, now = now, rows.agg(*[F.sum(p * F.col("tokens") * rate) for p in ps]).first()
        now = [tokens or 0.0 for tokens in now]
        if max(abs(a - b) for a, b in zip(before, now)) <= TOLERANCE * total:
            break
    missed = max((abs(have - goal) for have, goal in zip(now, goals)), default=0.0)
    if missed > MISSED_SHARE * total:
        warnings.warn(f"a domain's share of the tokens is {missed / total:.1%} from its target",
                      stacklevel=2)
    return rate


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                 least: float = 0.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``text_key`` (xxhash64), ``tokens``, ``domains`` (probabilities) and ``rate``.

    ``targets`` gives each domain's share of the tokens; the shares are scaled to sum to 1. A
    rate is how many copies of a document to expect in the mixture. An empty table gives none.
    """
    domains = list(targets)
    shares = [share / sum(targets.values()) for share in targets.values()]
    rows = checkpointed(domain_posteriors(docs, labelled, domains, id_col, text_col))
    pairs = [part for i, domain in enumerate(domains) for part in (F.lit(domain), F.col(f"p{i}"))]
    return rows.select(F.col("id").alias(id_col), "text_key", F.col("tokens").cast("long")
                       .alias("tokens"), F.create_map(*pairs).alias("domains"),
                       fitted_rate(rows, shares, least).alias("rate"))


def mixed(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``docs`` with each row as often as its rate says.

    The fraction of a rate is one more copy for that share of rows, by a hash of id and text.
    """
    part = F.pmod(F.xxhash64(id_col, "text_key", F.lit("copy")), F.lit(1 << 20)) / (1 << 20)
    copies = rates.select(F.col(id_col).alias("__id"), F.col("text_key").alias("__key"),
                          F.floor(F.col("rate") + part).cast("int").alias("__copies"))
    joined = docs.join(copies.where("__copies > 0"), F.col(id_col).eqNullSafe(F.col("__id"))
                       & (F.xxhash64(text_col) == F.col("__key")))
    return joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(
        docs.columns)


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: its language, or ``poor`` for poor or toxic text."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return labels.select("doc_id", "quality", "toxic").join(docs.select("doc_id", "lang"), "doc_id").select(
        "doc_id", F.when(good, F.col("lang")).otherwise("poor").alias("domain"))


def document_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain probabilities and sampling rate of every document."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return mixing_rates(docs, labelled_domains(docs, labels), TARGETS).drop("text_key")
