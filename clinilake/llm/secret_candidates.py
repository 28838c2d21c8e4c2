"""Extract candidate credentials from text using only built-in Spark functions.

Most candidates are detected by their surrounding syntax, regardless of length or name: the body of
a PEM block, the password in a URL, an assigned value, a quoted argument, the content of an XML
element, or the value after a keyword such as "password". A standalone token is a candidate if it is
too long to be an ordinary word or mixes letters and digits.

No part of the pattern backtracks more than once, so a scan is linear in the text length.
"""

from collections.abc import Iterable
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinilake.llm.corpus import text_or_empty

CONTEXT_CHARS = 48

# Word suffixes that may precede a credential with only whitespace as the separator.
KEYWORDS = "password passwd passphrase pass pwd secret token key bearer".split() + [
    "identified by"
]


def _char_class(characters: Iterable[str]) -> str:
    """Build an enumerated character class, which Java matches by table lookup, not range checks."""
    return "[" + "".join(sorted(set(characters))).replace("-", r"\-") + "]"


# Checking the last two letters first rules out most non-keywords.
_KEYWORD_ENDINGS = "".join(
    _char_class(variant[at] for kw in KEYWORDS for variant in (kw, kw.upper()))
    for at in (-2, -1)
)
_AFTER_KEYWORD = (
    rf"(?=[ \t])(?<={_KEYWORD_ENDINGS})(?i:"
    + "|".join(f"(?<={kw})" for kw in KEYWORDS)
    + ")"
)

# Boundaries that stop a value from consuming syntax that contains candidates of its own.
_STRUCTURE_START = (
    r"""-----BEGIN |[A-Za-z_-][\w.-]*+(?:=[^\s="']|=["']\w|:[ \t"']|[ \t]++[=:])"""
)
_NESTED_STRUCTURE = r"://|[;&?,(][\w .-]{3,40}+[=:]"
_VALUE_TERMINATOR = r"""</|[(,]["']|[,;.:)\]}]{1,4}+(?:[\s"']|\z)"""


def _quoted_value_pattern(quote: str) -> str:
    """Build a regex matching a single token or a phrase of short words up to the closing quote."""
    token = rf"(?:(?!{_NESTED_STRUCTURE})[^\s{quote}])++"
    word = rf"[^\s{quote}=:]{{1,15}}+"
    return f"(?<={quote})(?:{token}|{word}(?:(?!{_AFTER_KEYWORD}) {word})++)(?={quote})"


_UNQUOTED_VALUE = rf"""(?:(?!{_NESTED_STRUCTURE}|{_VALUE_TERMINATOR})[^\s"'`])++"""
_VALUE = (
    f"(?!{_STRUCTURE_START})(?:"
    + "|".join(
        [_quoted_value_pattern('"'), _quoted_value_pattern("'"), _UNQUOTED_VALUE]
    )
    + ")"
)
_OPENING_QUOTE = r"""(?:\s*+[bru]?+["'`])?+(?:(?i:bearer|basic|token) )?+"""

# PEM lines may be indented, or escaped or quoted when embedded in source code.
_LINE_BREAK = r"""(?:\s|\\[rn]|["']\s*+\+?+\s*+["'])*+"""
_PEM_LINE = r"[\w+/=]{16,}+|(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+"
_PEM_LAST_LINE = r"[^-]{1,80}+(?=-----END )"

_KEY_CHAR, _NO_DIGIT = (
    _char_class(f"{ascii_letters}{extra_chars}_+/-") for extra_chars in (digits, "")
)
_HAS_LETTER_AND_DIGIT = rf"(?={_NO_DIGIT}*+\d)(?=[\d_+/-]*+[A-Za-z])"


class _CandidatePattern(NamedTuple):
    """Regex parts in match order: a zero-width ``condition``, the ``opening`` and the ``value``."""

    opening: str
    value: str
    condition: str = ""

    def __str__(self) -> str:
        return self.condition + self.opening + self.value


PATTERNS_BY_KIND = {
    "block": _CandidatePattern(
        f"-----BEGIN [A-Z0-9 ]{{1,60}}+-----{_LINE_BREAK}",
        f"(?:(?:{_LINE_BREAK}(?:{_PEM_LINE}))++(?:{_PEM_LAST_LINE})?+|{_PEM_LAST_LINE})",
    ),
    "url": _CandidatePattern(r"://[^\s:/@]*+:", r"""[^\s/"']+(?=@)"""),
    "assignment": _CandidatePattern(
        rf"(?:=>|:=|={{1,3}}+|:(?!//))[ \t]*+{_OPENING_QUOTE}", _VALUE
    ),
    "argument": _CandidatePattern(r"""[(,]\s*+["']""", _VALUE),
    "element": _CandidatePattern(">", rf"(?:(?!{_NESTED_STRUCTURE})[^\s<>])++(?=</)"),
    "keyword": _CandidatePattern(
        rf"(?: is(?= ))?+[ \t]++{_OPENING_QUOTE}", f"(?![=:]){_VALUE}", _AFTER_KEYWORD
    ),
    # At least 16 characters, or 8 if letters and digits mix, plus any dotted segments and padding.
    "token": _CandidatePattern(
        "",
        rf"""{_KEY_CHAR}++(?:\.{_KEY_CHAR}{{16,}}+){{0,2}}+(?:==?+(?![\w+/-]|["']\w))?+""",
        f"(?<!{_KEY_CHAR})(?={_KEY_CHAR}{{8}})(?:(?={_KEY_CHAR}{{16}})|{_HAS_LETTER_AND_DIGIT})",
    ),
}

# All kinds but the last start with one of a few delimiters, so a lookahead skips them at letters.
*_STRUCTURES, _TOKEN = map(str, PATTERNS_BY_KIND.values())
CANDIDATE_PATTERN = rf"(?=[-:=(,> \t])(?:{'|'.join(_STRUCTURES)})|{_TOKEN}"


def _text_between_matches() -> Column:
    """Return the text between matches. Splitting on the pattern would recompile it per row."""
    without_nul = F.replace(F.col("text"), F.lit("\0"), F.lit("\1"))
    return F.split(F.regexp_replace(without_nul, CANDIDATE_PATTERN, "\0"), "\0")


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute the prefix sums of an array in O(log ``count``) passes."""

    def add_shifted(sums: Column, bit: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), bit)
        return F.transform(
            sums, lambda x, at: x + F.zeroifnull(F.get(sums, at - offset))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(count).cast("int")), values, add_shifted
    )


def _candidate_with_context(match: Column, at: Column) -> Column:
    """Build a struct of the match at index ``at``, its end offset and its surrounding context.

    Each element of ``pieces`` is a match prefixed with the gap that precedes it.
    """
    previous_pieces = [F.get("pieces", at - lag) for lag in (3, 2, 1)]
    following_text = F.coalesce(F.get("pieces", at + 1), F.get("gaps", at + 1))
    return F.struct(
        match.alias("match"),
        F.get("ends", at).cast("long").alias("end"),
        F.right(
            F.concat_ws("", *previous_pieces, F.get("gaps", at)), F.lit(CONTEXT_CHARS)
        ).alias("before"),
        F.left(following_text, F.lit(CONTEXT_CHARS)).alias("after"),
    )


def find_candidates(documents: DataFrame, path_column: str | None = None) -> DataFrame:
    """Extract candidate secrets for classification or manual review.

    Returns ``doc_id``, ``path`` (from ``path_column``, or null), ``start`` and ``end`` (zero-based
    character offsets, end exclusive), the pattern ``kind``, the ``value``, and the context
    ``before`` and ``after`` it. Candidates never overlap. No data is shuffled or written.

    Null or empty texts have no candidates, and long texts are never truncated. Null and duplicate
    IDs are passed through. Empty input returns no rows, and other columns are ignored.
    """
    match_count = F.size("matches")
    pieces = F.expr("transform(matches, (it, at) -> gaps[at] || it)")
    candidates = (
        documents.select(
            F.col("doc_id").cast("long"),
            (F.col(path_column) if path_column else F.lit(None))
            .cast("string")
            .alias("path"),
            text_or_empty(),
        )
        .withColumn(
            "matches", F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
        )
        .withColumn("gaps", F.when(match_count > 0, _text_between_matches()))
        .withColumn("pieces", pieces)
        .withColumn("ends", _prefix_sums(F.transform("pieces", F.length), match_count))
        .select(
            "doc_id", "path", F.inline(F.transform("matches", _candidate_with_context))
        )
    )
    opening_regexes = {
        name: f"^(?:{pattern.opening})" for name, pattern in PATTERNS_BY_KIND.items()
    }
    kind = F.coalesce(
        *[
            F.when(F.col("match").rlike(regex), name)
            for name, regex in opening_regexes.items()
        ]
    )
    opening = F.regexp_extract("match", "|".join(opening_regexes.values()), 0)
    value_length = F.length("match") - F.length("opening")
    return candidates.withColumn("opening", opening).select(
        "doc_id",
        "path",
        (F.col("end") - value_length).alias("start"),
        "end",
        kind.alias("kind"),
        F.right("match", value_length).alias("value"),
        F.right(F.concat("before", "opening"), F.lit(CONTEXT_CHARS)).alias("before"),
        "after",
    )
