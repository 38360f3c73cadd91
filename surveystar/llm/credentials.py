"""Finding secrets, including the parts of a credential that look harmless on their own.

Strong parts, such as ``password = ...``, are always reported. A weak one, such as a user name, a
URL or a random-looking string, is reported only if an interval join finds a complementary part
nearby in the same scope. Both sides of that join lie in the document's own row, so the whole scan
is one native expression and needs no shuffle.
"""

from __future__ import annotations

import codecs
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.llm.corpus import sanitise_text
from surveystar.llm.expressions import expand_struct, let, merge_spans, prefix_scan

# How many characters apart the starts of two parts of one credential may be.
MAX_PAIR_DISTANCE = 300
MASK = "[REDACTED]"


@dataclass(frozen=True)
class SecretPattern:
    """A sort of part. Its span is the one group of ``pattern``, which ends the match, if that is long enough."""

    name: str
    pattern: str
    min_length: int = 1


def _assignment_pattern(names: str, value: str) -> str:
    return rf"""(?i:{names})["']? *+[:=] *+["']?({value})"""


ASSIGNMENT = SecretPattern(
    "assign",
    _assignment_pattern("password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"),
    min_length=6,
)
ACCESS_KEY = SecretPattern("access", "(AKIA[A-Z0-9]{16,})")
HEX = SecretPattern("hex", "([0-9a-f]{24,})")

# A run that could be Base64, with both cases and a digit among its first 32 characters.
BASE64_KEY = SecretPattern(
    "key",
    "(?=[A-Za-z0-9+/]{32})(?=.{0,31}[0-9])(?=.{0,31}[a-z])(?=.{0,31}[A-Z])([A-Za-z0-9+/]++={0,2})",
)
PASSWORD = SecretPattern(
    "password",
    _assignment_pattern(
        "p(?<![a-z]p)(?:assword|asswd|assphrase|ass|wd)", r"""[^\s"',;\[]{3,}"""
    ),
)
USER = SecretPattern(
    "user",
    _assignment_pattern(
        "user(?:_?name|_?id)?|login|client_?id|account_?(?:name|sid)", r"[\w.@-]{3,}"
    ),
)

# A URL may carry a whole credential, as in scheme://user:password@host.
_URL_USERINFO_CHARS = r"\w.~%!$&*+=\-"
URL_USER = SecretPattern(
    "url_user", rf"://([{_URL_USERINFO_CHARS}]++)(?=:[{_URL_USERINFO_CHARS}:]++@)"
)
URL_PASSWORD = SecretPattern(
    "url_password", rf"://[{_URL_USERINFO_CHARS}]*+:([{_URL_USERINFO_CHARS}:]++)(?=@)"
)

_URL_HOST_PREFIX = rf"://(?:[{_URL_USERINFO_CHARS}:]*+@)?+"
_NAMED_HOST_PREFIX = (
    r"""(?i:host(?:name)?|server)["']? *+[:=] *+["']?(?![a-z:]{1,24}//)"""
)
ENDPOINT = SecretPattern(
    "endpoint",
    rf"(?:{_URL_HOST_PREFIX}|{_NAMED_HOST_PREFIX})(\w[\w.-]{{2,}}+(?::[0-9]+)?)",
)

STRONG_PATTERNS = (ASSIGNMENT, ACCESS_KEY, HEX)
_WEAK_SECRETS = (BASE64_KEY, PASSWORD, URL_PASSWORD)
_WEAK_CONTEXT = (USER, URL_USER, ENDPOINT)
# A blank line or the heading of a section in a configuration file starts a new scope.
_SCOPE_BREAK = SecretPattern(
    "break", r"(\n)(?=[ \t\r]*+(?:\n|\[[^\]\n]*+\][ \t\r]*+\n))"
)
_PATTERN_ORDER = (*STRONG_PATTERNS, *_WEAK_SECRETS, *_WEAK_CONTEXT, _SCOPE_BREAK)

# The kinds that make a credential together. Each pair has a strong part or a weak secret.
COMPLEMENTARY_PAIRS = (
    (ACCESS_KEY, BASE64_KEY),
    (ACCESS_KEY, ASSIGNMENT),
    (ACCESS_KEY, PASSWORD),
    (ACCESS_KEY, ENDPOINT),
    (USER, ASSIGNMENT),
    (USER, HEX),
    (USER, BASE64_KEY),
    (USER, PASSWORD),
    (ENDPOINT, ASSIGNMENT),
    (ENDPOINT, PASSWORD),
    (ENDPOINT, URL_PASSWORD),
    (URL_USER, URL_PASSWORD),
)

# No match of a part is shorter than this, which bounds how many parts lie within reach of one.
_MIN_MATCH_LENGTH = 6


def scan_secrets(docs: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """``doc_id`` and :func:`find_secrets` as ``secrets`` for every row, repeated rows and null ids included."""
    return docs.select(
        "doc_id", expand_struct(F.struct(find_secrets("text", reach).alias("secrets")))
    )


def redact_secrets(
    docs: DataFrame, mask: str = MASK, reach: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """All rows with their texts :func:`redacted`. An ``n_chars`` column follows the texts that change."""
    rows = docs.select(
        F.struct("*").alias("row"),
        expand_struct(F.struct(redact_text("text", mask, reach).alias("text"))),
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("text") != F.col("row.text"), length).otherwise(
                row["n_chars"]
            ),
        )
    return rows.select(row.alias("row")).select("row.*")


def find_secrets(text: Column | str = "text", reach: int = MAX_PAIR_DISTANCE) -> Column:
    """The reported parts of a text, as an array of ``kind, start, end, partner_start, match_start``. Null has none.

    Positions count code points from 0, and the end is excluded. Parts are ordered by start, and
    then by kind, strong ones first. Those of one kind never overlap. ``partner_start`` is where the
    first complementary part starts, and is null for a strong part that stands alone. ``match_start``
    is where the words that introduce the part start, such as ``password =``, or else the part itself.
    """

    def find(text: Column) -> Column:
        def with_context(suspects: Column) -> Column:
            # Most texts have no suspect, and then nothing else in them could be reported.
            context = (
                _find_matches(text, kind) for kind in (*_WEAK_CONTEXT, _SCOPE_BREAK)
            )
            return F.when(
                F.size(suspects) > 0, F.sort_array(F.concat(suspects, *context))
            ).otherwise(suspects)

        return let(
            F.concat(
                *(
                    _find_matches(text, kind)
                    for kind in (*STRONG_PATTERNS, *_WEAK_SECRETS)
                )
            ),
            with_context,
        )

    def is_reported(part: Column) -> Column:
        return is_strong(part) | part["partner_start"].isNotNull()

    scoped = let(let(sanitise_text(text), find), _assign_scopes)
    return F.filter(
        let(scoped, lambda parts: _interval_join(parts, reach)), is_reported
    )


def is_strong(part: Column) -> Column:
    """Whether a part is of a kind that needs no partner."""
    return part["kind"].isin([kind.name for kind in STRONG_PATTERNS])


def full_match_spans(parts: Column | str) -> Column:
    """``start, rank, end, kind`` of reported parts, in order, with the strong ones widened to their whole match."""
    kinds = F.lit([kind.name for kind in _PATTERN_ORDER])

    def widened(part: Column) -> Column:
        start = F.when(is_strong(part), part["match_start"]).otherwise(part["start"])
        rank = F.array_position(kinds, part["kind"])
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            part["end"].alias("end"),
            part["kind"].alias("kind"),
        )

    return F.sort_array(F.transform(parts, widened))


def redact_text(
    text: Column | str = "text", mask: str = MASK, reach: int = MAX_PAIR_DISTANCE
) -> Column:
    """The text with ``mask`` for each stretch that reported parts cover. Other texts, and null, stay as they are."""

    def cut_out(spans: Column) -> Column:
        def around_spans(wide: Column) -> Column:
            starts = F.array_prepend(spans["end"], 0)
            ends = F.array_append(spans["start"], (F.length(wide) / 4).cast("int"))
            return F.array_join(
                F.zip_with(
                    starts,
                    ends,
                    lambda start, end: _decode_utf32_slice(wide, start, end),
                ),
                mask,
            )

        return F.when(
            F.size(spans) > 0,
            let(F.encode(sanitise_text(text), "UTF-32"), around_spans),
        )

    return F.coalesce(let(merge_spans(find_secrets(text, reach)), cut_out), text)


def _decode_utf32_slice(wide: Column, start: Column, end: Column) -> Column:
    """A stretch of a text in UTF-32, where reaching it takes no scan. The decoder consumes one byte order mark."""
    return F.decode(
        F.concat(
            F.lit(codecs.BOM_UTF32_BE), wide.substr(4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )


def _find_matches(text: Column, kind: SecretPattern) -> Column:
    """``start, rank, end, kind, match_start`` of each part of one kind.

    A match ends where it and all before it add up to.
    """

    def part(value: Column, match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(value),
            "rank": _PATTERN_ORDER.index(kind),
            "end": end,
            "kind": kind.name,
        }
        fields["match_start"] = end - F.length(match)
        located = F.struct(
            *(F.lit(field).alias(name) for name, field in fields.items())
        )
        return F.when(F.length(value) >= kind.min_length, located)

    def locate(values: Column) -> Column:
        def within(matches: Column) -> Column:
            gaps = F.slice(F.split(text, kind.pattern), 1, F.size(values))
            ends = prefix_scan(
                F.zip_with(
                    gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
                ),
                operator.add,
            )
            return F.array_compact(
                F.transform(
                    ends,
                    lambda end, at: part(F.get(values, at), F.get(matches, at), end),
                )
            )

        located = let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), within)
        return F.when(F.size(values) > 0, located).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), 1), locate)


def _assign_scopes(ordered: Column) -> Column:
    """The parts among ordered parts and scope breaks, each with the number of its ``scope``."""
    scopes = prefix_scan(
        F.transform(
            ordered, lambda part: (part["kind"] == _SCOPE_BREAK.name).cast("int")
        ),
        operator.add,
    )
    scoped = F.zip_with(
        ordered, scopes, lambda part, scope: part.withField("scope", scope)
    )
    return F.filter(scoped, lambda part: part["kind"] != _SCOPE_BREAK.name)


def _interval_join(parts: Column, reach: int) -> Column:
    """Left-join each part to the first complementary part that starts within ``reach`` of it, in its scope.

    The parts are in order of their start, so each meets only a band of neighbours, as in a merge
    join. The work is linear even in a dump that consists of nothing but keys.
    """
    band = len(_PATTERN_ORDER) * (reach // _MIN_MATCH_LENGTH + 1)
    pairs = [
        f"{one.name} {other.name}"
        for pair in COMPLEMENTARY_PAIRS
        for one, other in (pair, pair[::-1])
    ]

    def joined(part: Column, at: Column) -> Column:
        def completes(other: Column) -> Column:
            return (
                other["start"].between(part["start"] - reach, part["start"] + reach)
                & (other["scope"] == part["scope"])
                & ((other["end"] <= part["start"]) | (part["end"] <= other["start"]))
                & F.concat_ws(" ", part["kind"], other["kind"]).isin(pairs)
            )

        partners = F.filter(
            F.slice(parts, F.greatest(at - band, F.lit(0)) + 1, 2 * band + 1), completes
        )
        own = (part[name].alias(name) for name in ("kind", "start", "end"))
        partner_start = F.get(partners, 0)["start"]
        return F.struct(
            *own,
            partner_start.alias("partner_start"),
            part["match_start"].alias("match_start"),
        )

    return F.transform(parts, joined)
