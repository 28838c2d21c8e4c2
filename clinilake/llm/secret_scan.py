"""Detect credentials in text and filter out false positives with a random forest.

The forest scores each candidate on its length, character class transitions, dictionary word
coverage, file path, and the surrounding syntax and words. It is trained on labelled findings, then
compiled to SQL, so the scan uses only built-in functions and needs no Python workers or shuffles.
"""

import json
import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinilake.llm.corpus import stage
from clinilake.llm.secret_candidates import KEYWORDS, find_candidates
from clinilake.llm.trees import bounded_sample, fit_forest, tree_sql
from clinilake.operators.frames import collect_aggregates

# Words that are common in identifiers and placeholders, and rare in random strings.
DICTIONARY_WORDS = tuple("""
    abstract access account admin api application args auth base buffer build cache change check
    class client code common component config connection content context controller create
    credential data database default delete demo description dummy element empty enable enter env
    environ error event example exception expired factory fake false file filter format function get
    goes handler header here hidden home http image index info input insert inter interface invalid
    item key library license list local main manager message method missing module name new node
    none null number object option package page param pass password path placeholder private process
    project provider public query read redacted replace request required reset resource response
    result sample secret self server service session settings source state static status store
    string system table test text this time todo token true type undefined update user util value
    version view with word write xxxx your
    """.split())

# Matches references to a credential stored elsewhere: a variable, template, call or file path.
_REFERENCE_PATTERN = r"^(?:\$[{(]|\$[A-Za-z_]++$|[%#]?\{|%\w*+%?$|<[a-zA-Z_ -]++>$|[~.]*/[a-z_./-]++$)|[(\[]$"

# Matches provider tokens, which have a short fixed prefix before the random part.
_PREFIXED_TOKEN_PATTERN = r"^(?:[A-Za-z]{2,10}[_-]){1,3}[\w-]*?[A-Za-z0-9]{16}"

# Matches uninformative text between a name and its value, such as a type or the word "value".
_FILLER_PATTERN = r"""(?i)(?:\b(?:value|string|str)\W*+)?+[\s"']*+\z"""

_WORDS_PER_MAP = 4


@dataclass(frozen=True)
class SecretForest:
    """A trained secret classifier. Fields are plain values, so ``dataclasses.asdict`` works on it.

    The three lookup tables hold the log-odds that a candidate is a secret given a context word, a
    path word or its value prefix. ``trees`` are SQL expressions over the features.
    """

    dictionary: Sequence[str]
    neighbour_odds: Mapping[str, float]
    path_odds: Mapping[str, float]
    mark_odds: Mapping[str, float]
    trees: Sequence[str] = ()

    def features(self) -> dict[str, Column]:
        features = self._value_features() | self._context_features()
        return {
            name: F.zeroifnull(feature.cast("double"))
            for name, feature in features.items()
        }

    def _value_features(self) -> dict[str, Column]:
        value, length = F.col("value"), F.length("value")
        longest_first = sorted(self.dictionary, key=len, reverse=True)

        def match_ratio(pattern: str, column: Column = value) -> Column:
            return 1 - F.length(F.regexp_replace(column, pattern, "")) / length

        num_runs = F.regexp_count(
            value, F.lit("[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")
        )
        return {
            "length": length,
            "transitions": (num_runs - 1) / length,
            "classes": sum(
                value.rlike(regex).cast("int") for regex in ("[a-z]", "[A-Z]", "[0-9]")
            ),
            "doubled_share": F.regexp_count(value, F.lit(r"(.)(?=\1)")) / length,
            "digit_share": match_ratio("[0-9]+"),
            "hex_share": match_ratio("[0-9a-fA-F-]+"),
            "upper_share": match_ratio("[A-Z]+"),
            "separator_share": match_ratio(r"[\s_./:-]+"),
            "symbol_share": match_ratio(r"[\p{Punct}&&[^_./:-]]+"),
            "dictionary_coverage": match_ratio(
                "|".join(map(re.escape, longest_first)), F.lower(value)
            ),
            "is_reference": value.rlike(_REFERENCE_PATTERN),
            "is_marked": value.rlike(_PREFIXED_TOKEN_PATTERN),
            "mark": F.get(_lookup_log_odds(_value_prefix(), self.mark_odds), 0),
        }

    def _context_features(self) -> dict[str, Column]:
        nearby_odds = F.col("nearby_odds")
        path_odds = F.col("path_odds")
        kind = F.col("kind")
        return {
            **{
                f"is_{name}": kind == name
                for name in ("block", "url", "keyword", "token")
            },
            "is_private_block": (kind == "block") & F.col("before").contains("PRIVATE"),
            "is_quoted": F.col("before").rlike("""["'`]$"""),
            "nearest_neighbour": F.get(nearby_odds, 0),
            "second_neighbour": F.get(nearby_odds, 1),
            "most_secret_neighbour": F.array_max(nearby_odds),
            "least_secret_neighbour": F.array_min(nearby_odds),
            "most_secret_folder": F.array_max(path_odds),
            "least_secret_folder": F.array_min(path_odds),
        }

    def with_features(self, candidates: DataFrame) -> DataFrame:
        """Add the feature columns.

        They are emitted by a generator so that filter pushdown cannot inline them into the trees.
        """
        odds_columns = {
            "nearby_odds": _lookup_log_odds(_context_words(), self.neighbour_odds),
            "path_odds": _lookup_log_odds(_split_words("path"), self.path_odds),
        }
        features = F.struct(
            *[feature.alias(name) for name, feature in self.features().items()]
        )
        return candidates.withColumns(odds_columns).select(
            *candidates.columns, F.inline(F.array(features))
        )

    def with_score(self, candidates: DataFrame) -> DataFrame:
        """Add ``score``, the fraction of secrets in the predicted leaf, averaged over all trees."""
        votes = F.aggregate(
            F.array(*map(F.expr, self.trees)), F.lit(0.0), lambda acc, x: acc + x
        )
        score = F.explode(F.array(votes / len(self.trees))).alias("score")
        return self.with_features(candidates).select(*candidates.columns, score)


def _split_words(text: Column | str) -> Column:
    """Split names like ``dbPassword``, ``DB_PASSWORD`` and ``dbpassword`` into lowercase words."""
    lowered = F.lower(
        F.regexp_replace(F.coalesce(text, F.lit("")), "(?<=[a-z])(?=[A-Z])", " ")
    )
    spaced = F.regexp_replace(lowered, "|".join(KEYWORDS), " $0 ")
    return F.regexp_extract_all(spaced, F.lit("[a-z]{2,}"), 0)


def _context_words() -> Column:
    """Return the three words before a candidate (nearest first) and the one after, on its line.

    Each word is tagged with its position, as in ``1:token``, because nearer words are more
    predictive. In a URL the syntax implies a password, so "password" is added before the candidate.
    """
    line = F.regexp_extract(
        F.regexp_replace("before", _FILLER_PATTERN, ""), r"(.*)\s*\z", 1
    )
    left_context = F.concat_ws(" ", line, F.when(F.col("kind") == "url", "password"))
    words_before = F.slice(F.reverse(_split_words(left_context)), 1, 3)
    words_after = F.slice(_split_words(F.substring_index("after", "\n", 1)), 1, 1)
    return F.concat(
        F.transform(
            words_before, lambda word, index: F.concat_ws(":", index + 1, word)
        ),
        F.transform(words_after, lambda word: F.concat(F.lit("next:"), word)),
    )


def _value_prefix() -> Column:
    """Extract the prefix that providers put on tokens and ids, as an array of at most one word."""
    return F.regexp_extract_all(
        "value", F.lit("^(?:[A-Za-z]{2,10}[_-]|[A-Za-z]{3})"), 0
    )


def _lookup_log_odds(words: Column, log_odds: Mapping[str, float]) -> Column:
    """Look up the log-odds of each word, defaulting to 0.

    Spark map lookups are linear scans, so the table is hashed into many small maps.
    """
    buckets = [{} for _ in range(len(log_odds) // _WORDS_PER_MAP + 1)]
    for word, odds in log_odds.items():
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = odds
    lookup = F.from_json(F.lit(json.dumps(buckets)), "array<map<string, double>>")
    return F.transform(
        words,
        lambda word: F.zeroifnull(
            lookup[(F.crc32(word) % len(buckets)).cast("int")][word]
        ),
    )


def fit_secret_forest(
    findings: DataFrame,
    max_examples: int = 50_000,
    trees: int = 25,
    depth: int = 12,
    dictionary: Sequence[str] = DICTIONARY_WORDS,
    seed: int = 0,
) -> SecretForest:
    """Train on at most ``max_examples`` rows of ``find_candidates`` with a boolean ``is_secret``.

    Every context or path word that is statistically significant in those rows is kept. Findings
    without a value or a label are skipped. Both classes must be present.
    """
    label = F.col("is_secret").cast("double").alias("label")
    valid_df = findings.filter((F.length("value") > 0) & F.col("is_secret").isNotNull())
    labelled_df = valid_df.select("kind", "value", "before", "after", "path", label)
    examples = stage(bounded_sample(labelled_df, max_examples)).coalesce(1)
    counts = collect_aggregates(
        examples, secrets=F.count_if(F.col("label") == 1), all=F.count("*")
    )
    if not 0 < counts["secrets"] < counts["all"]:
        raise ValueError(
            "the labelled findings must hold both secrets and false positives"
        )
    # Plain words and numbers are harmless in any context, so they carry no signal about context.
    alphanumeric_df = examples.filter(
        F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    )
    odds_tables = [
        _fit_word_log_odds(alphanumeric_df, words)
        for words in (_context_words(), _split_words("path"), _value_prefix())
    ]
    model = SecretForest(list(dictionary), *odds_tables)
    features_df = stage(model.with_features(examples)).coalesce(1)
    feature_names = list(model.features())
    forest = fit_forest(
        features_df, feature_names, trees, depth, seed, features_per_split="0.4"
    )
    return replace(model, trees=list(map(tree_sql, forest)))


def _fit_word_log_odds(examples: DataFrame, words: Column) -> dict[str, float]:
    """Return log-odds for words whose secret rate is over three standard errors from the base rate.

    The test requires at least ten examples of a word.
    """
    secrets = F.count_if(F.col("label") == 1)
    total = F.count("*")
    rate = collect_aggregates(examples, rate=(secrets + 1) / (total + 2))["rate"]
    significant_df = (
        examples.select("label", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(
            F.log((secrets / rate + 1) / ((total - secrets) / (1 - rate) + 1)).alias(
                "odds"
            ),
            (F.abs(secrets - total * rate) / F.sqrt(total * rate * (1 - rate))).alias(
                "errors"
            ),
            total.alias("total"),
        )
        .filter("errors > 3 AND total >= 10")
    )
    return dict(sorted((row["word"], row["odds"]) for row in significant_df.collect()))


def scan_secrets(
    documents: DataFrame,
    model: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate with the model's prediction, omitting the secret itself.

    Returns ``doc_id``, ``path``, ``start``, ``end``, ``kind``, ``value_sha256``, ``score`` and
    ``is_secret``, which is true when ``score >= threshold``. The hash of a weak password can be
    brute-forced, so treat the findings as being as sensitive as the corpus.

    Null or empty texts have no candidates, and long texts are never truncated. A null path is
    neutral. Rows are scanned independently, so duplicate rows produce duplicate findings and null
    ids are passed through. Empty input returns no rows, and other columns are ignored.
    """
    return model.with_score(find_candidates(documents, path)).select(
        "doc_id",
        "path",
        "start",
        "end",
        "kind",
        F.sha2("value", 256).alias("value_sha256"),
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )
