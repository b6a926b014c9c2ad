"""Secret scanning that correlates the parts of a credential.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
specific enough to be reported wherever they match. Others, such as user names, short passwords and
URLs, are common in harmless text. These weak candidates are reported only if a complementary part
is in the same scope: anywhere in a config file section, or nearby in a paragraph, where it is found
with an interval join. Everything runs in the JVM, and only offsets are shuffled.
"""

import operator
import string
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinproof.llm.spans import find_matches, let, prefix_scan
from pinproof.storage.scratch import store

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
_BREAK, _SECTION = "break", "section"

_ASSIGNMENT_OPERATOR = r"""["']? *[:=] *["']?"""
_ASSIGNMENT = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_VALUE = r"""[^\s"',;<>]{3,}"""
_KEY_CHAR = "[A-Za-z0-9+/_-]"


class Detector(NamedTuple):
    """A pattern for one part of a credential. ``strong`` matches need no complementary match.

    ``needs`` is a prefilter: every match contains at least one of its characters, so texts with
    none of them are skipped.
    """

    kind: str
    role: str
    pattern: str
    needs: str
    strong: bool = False
    accepts: Callable[[Column], Column] = lambda value: F.lit(True)


def _build_setting_detector(kind: str, role: str, name_pattern: str) -> Detector:
    return Detector(
        kind,
        role,
        rf"(?i)(?<![a-z])(?:{name_pattern}){_ASSIGNMENT_OPERATOR}{_VALUE}",
        needs=":=",
    )


DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _ASSIGNMENT,
        needs=":=",
        strong=True,
        accepts=lambda value: F.length(F.regexp_extract(value, _ASSIGNMENT, 1)) >= 8,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}", needs="K", strong=True),
    Detector("hex", SECRET, "[0-9a-f]{32,}", needs=string.hexdigits, strong=True),
    _build_setting_detector(
        "account",
        IDENTIFIER,
        "user(?:_?name|[_ ]?id)?|login|uid|account(?:_?name)?|(?:client|app|key)_?id",
    ),
    _build_setting_detector(
        "password", SECRET, "pass(?:word|wd|phrase)?|pwd|secret|token|api_?key"
    ),
    Detector("userinfo", SECRET, r"://[^\s/:@]++:[^\s/@]++@", needs="@"),
    Detector(
        "key",
        SECRET,
        rf"(?<!{_KEY_CHAR}){_KEY_CHAR}{{20,}}={{0,2}}",
        needs=string.digits,
        accepts=lambda value: value.rlike("^(?!/)(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"),
    ),
    Detector(
        "url", ENDPOINT, r"""(?<![a-z])[a-z][a-z0-9+]{1,15}+://[^\s"'<>]+""", needs="/"
    ),
    _build_setting_detector("host", ENDPOINT, "host(?:name)?|server|endpoint"),
)
# A scope ends at a blank line, a "[section]" line or a "---" line.
_SCOPE_BREAK = Detector(
    _BREAK, _BREAK, r"\n[ \t\r]*+(?:\[[^\]\n]*+\]|---)?[ \t\r]*+(?=\n)", needs="\n"
)
_SETTING_LINE = r"""[ \t]*+(?:export |- )?["']?[\w.-]++["']?[ \t]*+[:=](?!//)"""
# A scope is a config section if it has a "[section]" line or two consecutive key-value lines,
# ignoring comments.
_SECTION_MARKER = Detector(
    _SECTION,
    _SECTION,
    r"(?<![^\n])(?:[ \t\r]*+\[[^\]\n]*+\][ \t\r]*+(?=\n)"
    rf"|{_SETTING_LINE}[^\n]*+\n(?:[ \t]*+[#;][^\n]*+\n)*+{_SETTING_LINE})",
    needs="\n",
)


def find_secrets(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (start, end, kind, ``base``), sorted by start.

    ``base`` is true for strong matches, which are always reported. A weak candidate is included if
    its scope has a complementary match: at any distance in a config section, or at most
    ``max_distance`` characters away in prose. A secret complements an identifier or an endpoint,
    and vice versa. Candidates inside a strong match and random-looking keys inside a URL do not
    count as separate matches.

    Null and empty texts have no spans, and long texts are scanned in full. Rows are scanned
    independently, so null and duplicate ids are preserved. Other input columns are ignored.
    Empty input produces empty output. Use ``spans.mask_spans`` to redact the findings.
    """
    scanned_df = store(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row_no"),
            _find_scoped_matches(F.col("text")).alias("parts"),
        )
    ).table
    paired_df = (
        _find_paired_candidates(
            scanned_df.select("row_no", F.inline("parts")), max_distance
        )
        .groupBy("row_no")
        .agg(F.collect_set(F.struct("start", "end", "kind", "base")).alias("linked"))
    )
    strong_spans = F.transform(
        F.filter("parts", lambda match: match.base),
        lambda match: match.dropFields("role", "scope"),
    )
    spans = F.sort_array(F.concat(strong_spans, F.coalesce("linked", F.array())))
    return scanned_df.join(paired_df, "row_no", "left").select(
        "doc_id", spans.alias("spans")
    )


def _parts(text: Column, detector: Detector) -> Column:
    passes_prefilter = reduce(
        operator.or_, (text.contains(char) for char in detector.needs)
    )
    matches = find_matches(F.when(passes_prefilter, text), detector.pattern)
    return F.transform(
        F.filter(matches, lambda match: detector.accepts(match.value)),
        lambda match: F.struct(
            match.start.alias("start"),
            match.end.alias("end"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.strong).alias("base"),
            F.lit(detector.role).alias("role"),
        ),
    )


def _find_scoped_matches(text: Column) -> Column:
    """Return matches and section markers, with ``scope`` set to the number of preceding breaks."""

    def assign_scopes(sorted_matches: Column) -> Column:
        scopes = prefix_scan(
            F.transform(
                sorted_matches, lambda match: (match.role == _BREAK).cast("int")
            )
        )
        scoped = F.zip_with(
            sorted_matches, scopes, lambda match, scope: match.withField("scope", scope)
        )
        return F.filter(scoped, lambda match: match.role != _BREAK)

    def add_markers(matches: Column) -> Column:
        pairable_text = F.when(F.size(matches) > 1, text)
        markers = (
            _parts(pairable_text, detector)
            for detector in (_SCOPE_BREAK, _SECTION_MARKER)
        )
        return F.sort_array(F.concat(matches, *markers))

    all_matches = F.concat(*(_parts(text, detector) for detector in DETECTORS))
    return let(let(all_matches, add_markers), assign_scopes)


def _find_paired_candidates(matches_df: DataFrame, max_distance: int) -> DataFrame:
    """Return weak candidates that have a complementary match, using equi-joins on offset bins.

    A bin spans about ``max_distance`` characters, so it holds few matches even in a huge scope.
    Config sections need no pairwise join: once a section contains both a secret and a non-secret,
    every match in it has a complement.
    """
    is_marker = F.col("role") == _SECTION
    is_secret = F.col("role") == SECRET
    markers_df = matches_df.filter(is_marker)
    matches_df = matches_df.filter(~is_marker)
    start = F.col("start")
    end = F.col("end")
    is_weak = ~F.col("base")
    other = F.col("other")
    join_key = F.struct("row_no", "scope", "stretch")

    def explode_bins(
        df: DataFrame, range_start: Column, range_end: Column
    ) -> DataFrame:
        bins = F.sequence(
            F.floor(range_start / (max_distance + 1)),
            F.floor(range_end / (max_distance + 1)),
        )
        return df.withColumn("stretch", F.explode(bins))

    def build_right_side(df: DataFrame, margin: int) -> DataFrame:
        return explode_bins(df, start - margin, end + margin).select(
            F.struct(join_key.alias("place"), "start", "end", "role", "base").alias(
                "other"
            )
        )

    is_contained = (
        (join_key == other.place) & (other.start <= start) & (end <= other.end)
    )
    is_superseded = other.base | ((F.col("kind") == "key") & (other.role != SECRET))
    standalone_df = explode_bins(matches_df, start, start).join(
        build_right_side(matches_df, 0),
        is_weak & is_contained & is_superseded,
        "left_anti",
    )

    is_nearby = (
        (join_key == other.place)
        & (other.start - max_distance <= end)
        & (start <= other.end + max_distance)
    )
    is_complementary = is_secret != (other.role == SECRET)
    candidates_df = explode_bins(standalone_df.filter(is_weak), start, end)
    nearby_df = candidates_df.join(
        build_right_side(standalone_df, max_distance),
        is_nearby & is_complementary,
        "left_semi",
    )

    complete_sections_df = (
        standalone_df.unionByName(markers_df, allowMissingColumns=True)
        .groupBy("row_no", "scope")
        .agg(
            (
                F.some(is_marker) & F.some(is_secret) & F.some(~is_marker & ~is_secret)
            ).alias("linked")
        )
        .filter("linked")
    )
    return nearby_df.unionByName(
        standalone_df.filter(is_weak).join(
            complete_sections_df, ["row_no", "scope"], "left_semi"
        )
    )
