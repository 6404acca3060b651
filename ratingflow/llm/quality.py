"""Quality rules for documents and for the hosts they come from.

Each document is measured and held against a few rules. A host's documents that break a
rule are its failures; the share of failures per host, pulled towards the corpus by a
beta prior fitted to all hosts, decides whether the host as a whole is trusted, so a host
with three documents isn't condemned by two bad ones. Documents of rejected hosts go with it.

Everything is a column expression over whole texts: no document is exploded into rows.

Defined results: a null or empty text has no words and fails. A null host is a host of its
own. An empty table gives an empty result; repeated rows count repeatedly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.repeats import unused_name
from ratingflow.llm.texts import SPACE_CLASS
from ratingflow.workspace import run_dir, write_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50  # words in repeated three-word windows
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.3  # of the lines with a word
MAX_HOST_FAILURES = 0.5
MAX_PRIOR_DOCS = 1e6
SYMBOLS = "#*$%&|<>"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ADDED = [*MEASURES, "base_failed", "rule_failed", "n_lines", "host_failure_rate", "host_rejected", "kept"]


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE_CLASS + "+"), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more.

    Windows are sorted by hash, each with its place; equal neighbours are repeats. A
    repeated window then adds the words up to the next repeated one, three at most.
    """

    def places(hashes: Column) -> Column:
        windows = F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
            lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("i")),
        )
        return _with(
            F.sort_array(windows),
            lambda s: F.sort_array(F.transform(
                F.filter(s, lambda w, i: (w.h == F.get(s, i - 1).h) | (w.h == F.get(s, i + 1).h)), lambda w: w.i
            )),
        )

    def cover(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return _with(_with(F.transform(words, lambda w: F.xxhash64(w)), places), cover)


def measured(text: str = "text") -> Column:
    """A struct of the counts that the rules use, over the whole text, and the rules' outcome."""
    content = F.coalesce(F.col(text), F.lit(""))

    def count(words: Column) -> Column:
        lines = F.filter(F.split(content, "\n"), lambda line: F.translate(line, " \t\n\x0b\f\r", "") != "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(content, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
            (F.length(content) - F.length(F.translate(content, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def judge(m: Column) -> Column:
        # Too short, or mostly repetition.
        base = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)
        symbols = m.n_symbols > MAX_SYMBOLS_PER_WORD * m.n_words
        # A short text may repeat a heading or two.
        lines = (m.n_dup_lines > 2) & (m.n_dup_lines > MAX_DUPLICATE_LINES * m.n_lines)
        fields = [m[c].alias(c) for c in [*MEASURES, "n_lines"]]
        return F.struct(*fields, base.alias("base_failed"), (base | symbols | lines).alias("rule_failed"))

    return _with(_with(_words(content), count), judge)


def host_verdicts(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate, and whether to reject it.

    The beta prior's mean and strength are fitted to all hosts by the method of moments:
    the more the hosts' own rates differ beyond chance, the less a host is shrunk.
    """
    hosts = judged.groupBy(host).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed")
    )
    # Written, so that joins know its size.
    hosts = write_table(hosts, run_dir(judged.sparkSession, "host_failures"))
    n, bad = F.col("n_docs").cast("double"), F.col("n_failed").cast("double")
    k, total, failures, squares, weights = hosts.agg(
        F.count(F.lit(1)), F.sum(n), F.sum(bad), F.sum(bad * bad / n), F.sum(n * n)
    ).first()
    mean, strength = beta_prior(k, total or 0.0, failures or 0.0, squares or 0.0, weights or 0.0)
    rate = (bad + mean * strength) / (n + strength)
    return hosts.select(host, rate.alias("host_failure_rate"), (rate > MAX_HOST_FAILURES).alias("host_rejected"))


def beta_prior(hosts: int, docs: float, failures: float, squares: float, weights: float) -> tuple[float, float]:
    """Mean and strength (in documents) of the prior, from sums over hosts.

    ``squares`` sums failures^2 / documents and ``weights`` documents^2.
    """
    if not docs:
        return 0.0, 1.0
    mean = failures / docs
    chance = mean * (1 - mean)
    beyond_chance = squares - docs * mean * mean - (hosts - 1) * chance
    room = docs - weights / docs
    between = beyond_chance / room if room > 0 else 0.0
    return mean, min(max(chance / between - 1, 1.0), MAX_PRIOR_DOCS) if between > 0 else MAX_PRIOR_DOCS


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", keep_text: bool = True) -> DataFrame:
    """``docs`` with its measures, ``base_failed``, ``rule_failed``, the host's verdict and ``kept``.

    A document is kept if it breaks no rule and its host isn't rejected. Columns of these
    names are replaced. The texts are measured once and written with the result, or left out
    of it unless ``keep_text``.
    """
    docs = docs.drop(*ADDED)
    measure, key = unused_name(docs, "measured"), unused_name(docs, "host_key")
    judged = docs.withColumn(measure, measured(text))
    if not keep_text:
        docs, judged = docs.drop(text), judged.drop(text)
    judged = write_table(judged, run_dir(docs.sparkSession, "measured"))
    failures = judged.select(F.col(host).alias(key), F.col(measure)["rule_failed"].alias("failed"))
    hosts = host_verdicts(failures, key, "failed")
    verdict = judged.join(hosts, judged[host].eqNullSafe(hosts[key]), "left").drop(key)
    return verdict.select(
        *docs.columns,
        *(F.col(measure)[c].alias(c) for c in [*MEASURES, "base_failed", "rule_failed", "n_lines"]),
        "host_failure_rate",
        "host_rejected",
        (~F.col(measure)["rule_failed"] & ~F.col("host_rejected")).alias("kept"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether the rules and its host's record keep it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    first = ["doc_id", *MEASURES, "base_failed", "kept"]
    return judge_documents(docs, keep_text=False).select(*first, "rule_failed", "host_failure_rate", "host_rejected")
