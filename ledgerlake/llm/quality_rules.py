"""Quality rules for texts, compiled from a table into one projection.

``RULES`` lists ratios of counts with the lowest and highest value that a good
text may have.  ``text_measures`` computes the counts behind them and
``failed_rules`` compiles the table into column expressions, so that all rules run
inside Spark's own projection, in one pass over the texts and without any
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import WHITE_SPACE, let, run_hashes, words_of

#: Frequent function words of languages in Latin letters: English, German, French,
#: Spanish; then Italian, Portuguese, Dutch, Polish, Czech, Swedish, Danish,
#: Romanian, Turkish, Finnish, Hungarian, Indonesian and Vietnamese.
STOP_WORDS = (
    "the of and to in is that for it was on are as with be by this at from or an have not which "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an "
    "de la le et les des en un une du que est pour qui dans a par plus pas au sur ne se ce il sont "
    "el los las y del por con para una su al lo como más o pero sus no si "
    "di il che è sono della ao os um uma não do da em het een van dat niet zijn op te "
    "w na z się jest nie że je v že och att det som på er ikke til og și în cu este "
    "bir ve bu için ile ja on ei että hogy és egy az yang dan itu untuk và của là có"
).split()
#: A character that no word in Latin letters has.  The list can't judge words of
#: other scripts, so they count as if they were on it.
OTHER_SCRIPT = r"[\x{0370}-\x{1DFF}\x{2C00}-\x{FAFF}\x{10000}-\x{1FFFF}]"
REPEATED_RUN = 5


class Rule(NamedTuple):
    """A good text has ``lowest <= count / per <= highest``.  ``spare`` is
    added to the count, so that a short text doesn't fail for one word."""

    name: str
    count: str
    per: str
    lowest: float
    highest: float
    spare: int = 0


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 20.0),
    Rule("symbols", "n_symbols", "n_words", 0.0, 0.3),
    Rule("stop_words", "n_stop_words", "n_words", 0.03, 2.0, spare=1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.4),
)


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of REPEATED_RUN words that occur twice or more."""

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))

        def repeated(sorted_runs: Column) -> Column:
            same = lambda i, j: F.get(sorted_runs, i)["run"] == F.get(sorted_runs, j)["run"]
            either = lambda i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False))
            at = F.filter(F.sequence(F.lit(0), F.size(sorted_runs) - 1), either)
            return F.sort_array(F.transform(at, lambda i: F.get(sorted_runs, i)["at"]))

        def union(starts: Column) -> Column:
            nexts = F.transform(starts, lambda start, i: F.coalesce(F.get(starts, i + 1) - start, F.lit(REPEATED_RUN)))
            return F.aggregate(nexts, F.lit(0), lambda total, gap: total + F.least(gap, F.lit(REPEATED_RUN)))

        return let(let(placed, repeated), union)

    # Most texts repeat nothing, which a count of distinct runs shows at once.
    return let(
        run_hashes(words, REPEATED_RUN),
        lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(0),
    )


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; all are 0 for NULL.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``:
    characters of ``#*$%&|<>``; ``n_lines``: lines with a word;
    ``n_dup_lines``: those equal to an earlier one; ``n_stop_words``: frequent
    function words and words in other than Latin letters;
    ``n_repeat_words``: words in runs of five that occur twice or more.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    distinct_lines = let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.char_length(F.array_join(words, "")).alias("word_chars"),
            F.size(F.filter(words, lambda word: F.lower(word).isin(STOP_WORDS) | word.rlike(OTHER_SCRIPT))).alias("n_stop_words"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    both = F.struct(
        let(words_of(text), counts).alias("words"),
        distinct_lines.alias("lines"),
        F.char_length(F.regexp_replace(whole, "[^#*$%&|<>]+", "")).alias("symbols"),
    )
    return let(
        both,
        lambda x: F.struct(
            *(x["words"][c].cast("long").alias(c) for c in ("n_words", "word_chars", "n_stop_words", "n_repeat_words")),
            x["symbols"].cast("long").alias("n_symbols"),
            x["lines"]["all"].cast("long").alias("n_lines"),
            (x["lines"]["all"] - x["lines"]["distinct"]).cast("long").alias("n_dup_lines"),
        ),
    )


def failed_rules(measures: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Names of the rules that the measures break, from the table alone.  A
    ratio whose divisor is 0 breaks no rule."""
    broken = []
    for rule in rules:
        ratio = F.try_divide(measures[rule.count] + rule.spare, measures[rule.per])
        broken.append(F.when((ratio < rule.lowest) | (ratio > rule.highest), F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def base_failed(measures: Column) -> Column:
    """Too few words to judge, or over a fifth of them in repeated runs."""
    return (measures["n_words"] < 10) | (100 * measures["n_repeat_words"] > 20 * measures["n_words"])


def judge_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: ``id_col``, the counts of ``text_measures``, ``base_failed``,
    ``kept`` (no base failure and no broken rule) and ``failed_rules``.  A
    NULL text has no words and isn't kept; repeated rows are judged alike."""
    measured = docs.select(F.col(id_col), text_measures(F.col(text_col)).alias("m"))
    failed = measured.select(
        id_col, "m", base_failed(F.col("m")).alias("base_failed"), failed_rules(F.col("m"), rules).alias("failed_rules")
    )
    return failed.select(
        id_col, "m.*", "base_failed", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules"
    )


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""
    measures = text_measures(F.col(text_col))
    return docs.where(let(measures, lambda m: ~base_failed(m) & (F.size(failed_rules(m, rules)) == 0)))
