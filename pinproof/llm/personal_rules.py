"""PII candidate patterns and the labeling functions that vote on each candidate.

Quantifiers are possessive and anchored to the start of a character run. This leaves the matches
unchanged but avoids deep recursion and quadratic time in Java's regex engine.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common given names, common family names, and words that indicate a non-person entity.
GIVEN_NAMES = """
    ahmed alice ana andreas anna antonio barbara budi carlos carmen charles daniel david dewi
    elizabeth emily emma fatima françois hans isabel jacques james jane javier jean jennifer jessica
    john josé joseph juan julia jürgen karen klaus laura linda lisa luis manuel maria marie mary
    maría michael michel mohammed monika nathalie nicolas olivia patricia paul pedro peter philippe
    pierre richard robert sabine sarah siti sophie stefan susan thomas ursula wei william wolfgang
""".split()
FAMILY_NAMES = """
    anderson becker bernard brown chen davis dubois dupont durand fernández fischer garcia garcía
    gonzález hernández hoffmann johnson jones khan kim kumar lee lefebvre lópez martin martínez
    meyer miller moreau müller nguyen patel pérez rodríguez santoso schmidt schneider silva singh
    smith sánchez taylor wagner wang weber williams wilson zhang
""".split()
NON_PERSON_WORDS = """
    admin agency airport association avenue bank center centre church city college commons company
    corporation council county department foundation gmbh group hospital hotel inc info institute
    island lake library licence license ltd ministry museum national noreply office park press prize
    public river road saint school society software states station street support united university
""".split()
# Titles that directly precede a name, and generic words used instead of a name in salutations.
TITLES = "Mr Mrs Ms Dr Dear Herr Frau Madame Monsieur Señor Señora".split()
SALUTATION_WORDS = """
    all colleague colleagues customer customers friend friends hiring madam manager member members
    president reader readers sir team user valued
""".split()


class Gazetteers(NamedTuple):
    """Lowercase given and family names learned from a corpus."""

    given: Sequence[str] = ()
    family: Sequence[str] = ()


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_valid_octets(address: Column) -> Column:
    return address.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _passes_luhn(number: Column) -> Column:
    digits = _extract_digits(number)

    def compute_term(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), compute_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, value: acc + value)
    return F.length(digits).between(12, 19) & (checksum % 10 == 0)


def _passes_mod_97(account: Column) -> Column:
    rotated = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[^ ]"), 0), F.lit(0), update_remainder
        )
        == 1
    )


class EntityType(NamedTuple):
    """Detection rules for one PII entity type.

    ``check`` returns true for a well-formed value, false for a malformed one and null if the format
    is inconclusive. ``cues`` are context words that precede the entity. Well-formed values of a
    ``base`` type are always reported. Texts not matching the cheap ``needs`` prefilter are skipped.
    """

    name: str
    pattern: str
    needs: str
    cues: str
    check: Callable[[Column], Column] = lambda value: F.lit(None).cast("boolean")
    base: bool = False


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CAPITALIZED_WORD = r"\p{Lu}\p{Ll}++"
_TITLE = f"(?:{'|'.join(TITLES)})"
TITLED_NAME = rf"(?=[A-Z]){_TITLE}\.? (?!{_TITLE}\b)({_CAPITALIZED_WORD}(?: {_CAPITALIZED_WORD}){{0,2}})"
_DIGIT = "[0-9]"
# Checked first to avoid evaluating a word alternation at every digit and space.
_WORD_START = r"(?=\p{L})(?<!\p{L})"
_EMAIL_CUES = "e-?mail|contact|write to|correo|courriel"
_PHONE_CUES = "tel|phone|telephone|telefon|teléfono|téléphone|mobile|cell|call|fax"
PII_TYPES = (
    EntityType(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues=_EMAIL_CUES,
        check=lambda value: F.lit(True),
        base=True,
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs=_DIGIT,
        cues="ip|client|visitor|logged in",
        check=_has_valid_octets,
        base=True,
    ),
    EntityType(
        "card",
        "[0-9](?:[ -]?[0-9]){11,}+",
        needs=_DIGIT,
        cues="card|visa|mastercard|amex|carte|karte|tarjeta",
        check=_passes_luhn,
        base=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=_DIGIT,
        cues=_PHONE_CUES,
        check=lambda value: F.length(_extract_digits(value)).between(9, 15),
        base=True,
    ),
    EntityType(
        "telephone",
        r"(?<![0-9+(][ .-]?)(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}"
        r"(?![ .-]?[0-9])",
        needs=_DIGIT,
        cues=_PHONE_CUES,
        check=lambda value: F.when(
            value.rlike(r"^\([2-9][0-9]{2}\) [0-9]{3}-[0-9]{4}$"), True
        ),
    ),
    EntityType(
        "ssn",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needs=_DIGIT,
        cues="ssn|social security",
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    EntityType(
        "iban",
        r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?![A-Z0-9])",
        needs=_DIGIT,
        cues="iban|account|konto|compte|cuenta",
        check=_passes_mod_97,
    ),
    EntityType(
        "birthday",
        r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})"
        r"(?![0-9])",
        needs=_DIGIT,
        cues="born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
    EntityType(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}(?: {_CAPITALIZED_WORD}){{1,3}} (?:Street|Road|Avenue|Lane|Drive)\b",
        needs=_DIGIT,
        cues="address|lives?|living|resides?|home|ship to",
    ),
    EntityType(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_TITLE} )"
        rf"{_CAPITALIZED_WORD}(?: {_CAPITALIZED_WORD}){{1,2}}",
        needs="",
        cues="mrs?|ms|dr|dear|herr|frau|madame|monsieur|señora?|name|signed|patient",
    ),
)


def _vote(in_favour: Column | None = None, against: Column | None = None) -> Column:
    """Return -1 if ``against`` is true, else 1 if ``in_favour`` is true, else 0 (abstain)."""
    always_false = F.lit(False)
    vote = F.when(always_false if against is None else against, -1)
    return vote.when(always_false if in_favour is None else in_favour, 1).otherwise(0)


def _is_placeholder(span: Column) -> Column:
    """Detect dummy values. They are well-formed by design, so their format is no evidence of PII."""
    return _extract_digits(span.value).rlike(r"^(?:([0-9])\1{5,}+|0?1234567890?)$")


def _matches_gazetteer(
    value: Column, gazetteer: list[str], template: str = "{}"
) -> Column:
    pattern = rf"{_WORD_START}(?:{'|'.join(gazetteer)})(?!\p{{L}})"
    return value.rlike("(?iu)" + template.format(pattern))


def _is_preceded_by_cue(span: Column, cues: str, max_gap_words: int) -> Column:
    gap_pattern = rf"(?:\P{{L}}++\p{{L}}++){{0,{max_gap_words}}}"
    return span.before.rlike(rf"(?iu){_WORD_START}(?:{cues}){gap_pattern}\P{{L}}*+$")


def _has_context_cue(span: Column) -> Column:
    cue_matches = (
        F.when(span.kind == pii_type.name, _is_preceded_by_cue(span, pii_type.cues, 2))
        for pii_type in PII_TYPES
    )
    return F.coalesce(*cue_matches)


# Labeling functions receive a candidate's kind, value, well_formed flag and surrounding text.
LABELING_FUNCTIONS: dict[str, Callable[[Column], Column]] = {
    "regex: form": lambda span: _vote(
        span.well_formed & ~_is_placeholder(span), ~span.well_formed
    ),
    "regex: placeholder": lambda span: _vote(against=_is_placeholder(span)),
    "gazetteer: given name": lambda span: _vote(
        _matches_gazetteer(span.value, GIVEN_NAMES, "^{}")
    ),
    "gazetteer: family name": lambda span: _vote(
        _matches_gazetteer(span.value, FAMILY_NAMES, "{}(?:@|$)")
    ),
    "gazetteer: impersonal": lambda span: _vote(
        against=(span.kind != "address")
        & _matches_gazetteer(span.value, NON_PERSON_WORDS)
    ),
    "context: announced": lambda span: _vote(_has_context_cue(span)),
    "context: technical": lambda span: _vote(
        against=_is_preceded_by_cue(
            span, "version|release|build|isbn|order|invoice|serial|tracking", 1
        )
    ),
}


def build_labeling_functions(
    gazetteers: Gazetteers,
) -> dict[str, Callable[[Column], Column]]:
    """Return the built-in labeling functions plus one for each learned gazetteer."""

    def make_labeling_fn(
        names: Sequence[str], position: int
    ) -> Callable[[Column], Column]:
        return lambda span: _vote(
            F.lower(F.substring_index(span.value, " ", position)).isin(*names)
        )

    return LABELING_FUNCTIONS | {
        "gazetteer: learned given name": make_labeling_fn(gazetteers.given, 1),
        "gazetteer: learned family name": make_labeling_fn(gazetteers.family, -1),
    }


# Features used by the span classifier in addition to the entity type and votes.
SPAN_FEATURES: dict[str, Callable[[Column], Column]] = {
    "grouped digits": lambda span: span.value.rlike("[0-9][ -][0-9]"),
    "after a label": lambda span: span.before.rlike(r": *\z"),
    "opens a sentence": lambda span: span.before.rlike(r"(?:^|[.!?] |\n)\z"),
    "inside a longer token": lambda span: (
        span.before.rlike(r"[\w/=]\z") | span.after.rlike(r"^[\w/=]")
    ),
}
