"""Quality filtering by rules that vote, weighted by how reliable each turns out to be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.llm.common import BLANKS, UPPER, let, stored

WINDOW = 5


def _removed(text: Column, chars: str) -> Column:
    """How many characters of `text` are in `chars`."""
    return F.char_length(text) - F.char_length(F.translate(text, chars, ""))


def repeated_words(words: Column) -> Column:
    """Number of words inside five-word windows that occur at least twice in `words`."""

    def covered(windows: Column) -> Column:
        by_value = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            by_value,
            lambda s: F.filter(
                s,
                lambda w, i: F.coalesce(
                    (F.get(s, i - 1)["h"] == w["h"]) | (F.get(s, i + 1)["h"] == w["h"]),
                    F.get(s, i - 1)["h"] == w["h"],
                    F.get(s, i + 1)["h"] == w["h"],
                    F.lit(False),
                ),
            ),
        )
        starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - p, F.lit(WINDOW)))),
                F.lit(0),
                lambda a, b: a + b,
            ),
        )

    def counted(hashes: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]),
        )
        return let(
            windows,
            lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0),
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, let(hashes, counted)).otherwise(0).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per document the counts that the rules look at. A null text has no words."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim("t", F.lit(BLANKS))
    filled = F.filter(F.split("t", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return (
        docs.select("doc_id", text.alias("t"))
        .withColumn("w", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")))
        .withColumn("l", filled)
        .select(
            "doc_id",
            F.size("w").cast("long").alias("n_words"),
            F.char_length(F.translate("t", BLANKS, "")).cast("long").alias("word_chars"),
            _removed(F.col("t"), "#*$%&|<>").cast("long").alias("n_symbols"),
            (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("w")).alias("n_repeat_words"),
            F.size("l").cast("long").alias("n_filled_lines"),
            _removed(F.col("t"), UPPER).cast("long").alias("n_capitals"),
            _removed(F.col("t"), "!?").cast("long").alias("n_exclaims"),
        )
    )


#: Each rule: when it votes against a document, and when for it. Otherwise it abstains.
RULES = {
    "symbols": ("10 * n_symbols > n_words", "50 * n_symbols <= n_words"),
    "capitals": ("10 * n_capitals > 3 * word_chars", "10 * n_capitals <= word_chars"),
    "exclaims": ("5 * n_exclaims > n_words", "50 * n_exclaims <= n_words"),
    "repeated_lines": ("5 * n_dup_lines > n_filled_lines", "n_dup_lines = 0"),
    "repeated_words": ("10 * n_repeat_words > n_words", "n_repeat_words = 0"),
    "word_length": ("word_chars < 2 * n_words or word_chars > 15 * n_words", "word_chars between 3 * n_words and 12 * n_words"),
}


def _weights(votes: str, model: str) -> str:
    """Weight of each class of documents, given one document's votes and a model with the
    `share` of each class and how often each rule votes `against` documents of a class."""
    n = len(RULES)
    return f"""transform(sequence(0, {n}), c -> {model}.share[c] * aggregate(sequence(0, {n - 1}), 1D, (s, k) -> s * CASE
        {votes}[k] WHEN -1 THEN {model}.against[c * {n} + k] WHEN 1 THEN 1 - {model}.against[c * {n} + k] ELSE 1D END))"""


def _total(weights: str) -> str:
    return f"aggregate({weights}, 0D, (s, x) -> s + x)"


def learn_rules(votes: DataFrame, iterations: int = 40) -> dict:
    """Estimate each rule's reliability without labels, by expectation-maximisation.

    `votes` has an array column `votes` (-1, 0 or 1 per rule). Bad documents fail in
    different ways, so the model has one class of good documents and one of bad documents
    per rule, which that rule mostly votes against. `share` is the part of the documents in
    each class (good first), `against` how often each rule, where it votes, votes against
    them. A prior worth all documents keeps the good class from explaining failures away;
    ten documents' worth starts the others. No documents: the start values.

    Documents with equal votes are counted together, so the iterations run over at most
    3^rules patterns, inside one SQL expression.
    """
    n = len(RULES)
    share = [0.8] + [0.2 / n] * n
    against = [0.002] * n + [0.9 if c == k else 0.1 for c in range(n) for k in range(n)]
    numbers = lambda x: "array(" + ", ".join(f"{v!r}D" for v in x) + ")"
    start = f"named_struct('share', {numbers(share)}, 'against', {numbers(against)})"
    judged = f"""transform(patterns, p -> transform(array({_weights('p.votes', 'm')}), w ->
        named_struct('votes', p.votes, 'n', p.n, 'part', transform(w, x -> p.n * x / {_total('w')})))[0])"""
    voted = lambda test: f"aggregate(e, 0D, (s, p) -> s + IF(p.votes[j % {n}] {test}, p.part[j div {n}], 0D))"
    prior = f"IF(j < {n}, documents + 10, 10D)"
    step = f"""transform(array({judged}), e -> named_struct(
        'share', transform({numbers(share)}, (x, c) -> (10 * x + aggregate(e, 0D, (s, p) -> s + p.part[c])) / (10 + documents)),
        'against', transform({numbers(against)}, (x, j) -> ({prior} * x + {voted('= -1')}) / ({prior} + {voted('!= 0')}))))[0]"""
    patterns = votes.groupBy("votes").agg(F.count("*").cast("double").alias("n"))
    model = patterns.agg(
        F.collect_list(F.struct("votes", "n")).alias("patterns"), F.coalesce(F.sum("n"), F.lit(0.0)).alias("documents")
    ).selectExpr(f"aggregate(sequence(1, {iterations}), {start}, (m, i) -> {step}) AS m")
    return model.first()["m"].asDict()


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge each document by rules whose weights are learned from how they agree.

    Returns `doc_id`, the counts of `text_statistics`, `base_failed` (fewer than ten words,
    or over a fifth of the words in repeated five-word windows), `quality` (probability that
    the document is good) and `kept` (not `base_failed`, and `quality` at least one half).
    Null ids and repeated rows pass through, a row each; an empty table gives no rows.
    """
    votes = F.array(*[F.expr(f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END") for bad, good in RULES.values()])
    stats = stored(
        text_statistics(docs)
        .withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
        .withColumn("votes", votes)
    )
    model = ", ".join(f"'{k}', array({', '.join(f'{x!r}D' for x in v)})" for k, v in learn_rules(stats).items())
    quality = F.expr(
        f"transform(array(named_struct({model})), m -> transform(array({_weights('votes', 'm')}), w -> w[0] / {_total('w')})[0])[0]"
    )
    return (
        stats.withColumn("quality", quality)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
        .drop("votes")
    )
