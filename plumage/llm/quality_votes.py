"""Quality filtering by weak supervision.

Simple rules over text statistics vote *good* (1) or *bad* (-1) or abstain (0).  No rule is trusted by itself: expectation-maximisation estimates from the
votes alone how often each rule votes either way on good and on bad texts, and
a document is kept by the posterior probability that it is good.

Only the histogram of vote patterns reaches the driver: at most ``3 ** rules``
rows, whatever the corpus size.  Everything else is Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
PRIOR_GOOD = 0.8
TRUST = 4.0
ROUNDS = 200


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def vote_rules() -> dict[str, Column]:
    """Each rule's vote on a row of text statistics.

    The fault rules vote bad or abstain, since lacking one fault says little
    about the others; ``prose`` votes good on texts that look like running text.
    """
    symbols, capitals = _share("n_symbols", "n_words"), _share("n_upper", "word_chars")
    exclaims, repeats = _share("n_exclaims", "n_words"), _share("n_repeat_words", "n_words")
    variety, length = _share("n_distinct_words", "n_words"), _share("word_chars", "n_words")
    faults = {
        "symbols": symbols > 0.25,
        "capitals": capitals > 0.4,
        "exclaims": exclaims > 0.3,
        "repeats": repeats > 0.5,
        "monotony": (F.col("n_words") < 1000) & (variety < 0.4),
        "word_length": ~length.between(2, 15),
    }
    prose = (symbols < 0.1) & (capitals < 0.2) & (exclaims < 0.1) & length.between(3, 12)
    votes = {name: F.when(fault, -1).otherwise(0) for name, fault in faults.items()}
    votes["prose"] = F.when(prose, 1).otherwise(0)
    return {name: vote.cast("tinyint") for name, vote in votes.items()}


def fit_votes(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[dict[int, float]]]:
    """Estimate rule reliabilities from vote patterns and their counts.

    Returns the log odds of *good* before any vote and, per rule, the log
    likelihood ratio of each vote.  With no patterns there are no ratios.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    total = sum(n for _, n in patterns)

    def rates(weight_of) -> list[dict[int, float]]:
        counts = [{1: 0.5, 0: 0.5, -1: 0.5} for _ in range(n_rules)]
        for votes, n in patterns:
            for j, v in enumerate(votes):
                counts[j][v] += n * weight_of(votes, v)
        return [{v: c / sum(seen.values()) for v, c in seen.items()} for seen in counts]

    # Start from votes that are right far more often than wrong; this also fixes which class is good.
    prior = PRIOR_GOOD
    good, bad = rates(lambda _, v: TRUST ** v), rates(lambda _, v: TRUST ** -v)
    for _ in range(ROUNDS if total else 0):
        chance = {}
        for votes, _n in patterns:
            odds = math.log(prior / (1 - prior)) + sum(
                math.log(good[j][v] / bad[j][v]) for j, v in enumerate(votes))
            chance[votes] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
        before, prior = prior, (1 + sum(n * chance[votes] for votes, n in patterns)) / (total + 2)
        good = rates(lambda votes, _: chance[votes])
        bad = rates(lambda votes, _: 1 - chance[votes])
        if abs(prior - before) < 1e-9:
            break
    return math.log(prior / (1 - prior)), [
        {v: math.log(good[j][v] / bad[j][v]) for v in (1, 0, -1)} for j in range(n_rules)]


def score_quality(stats: DataFrame) -> DataFrame:
    """Add ``quality`` (posterior probability of a good text), ``base_failed`` and ``kept``.

    ``stats`` has the columns of ``text_stats.STATS``; it is read twice, so pass
    a written table.  A text fails outright when it has fewer than 20 words or
    when more than 30% of its words lie in repeated 8-word runs; this includes
    empty texts.  An empty table gives an empty result.
    """
    rules = vote_rules()
    seen = stats.groupBy(*[vote.alias(name) for name, vote in rules.items()]).count().collect()
    base, ratios = fit_votes([(tuple(r)[:-1], r["count"]) for r in seen])
    odds = F.lit(base)
    for (_, vote), ratio in zip(rules.items(), ratios):
        odds = odds + F.when(vote == 1, ratio[1]).when(vote == -1, ratio[-1]).otherwise(ratio[0])
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (stats.withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))
