"""PII kind definitions and the labelers that vote on candidate spans.

Patterns use possessive quantifiers and lookbehinds, so they run in linear time and constant stack
space on texts of any length.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Adam Alice Amanda Ana Andrea Andrew Anna Anne Antonio Barbara Bob Carlos Carmen Carol Charles
    Christopher Claire Daniel David Elena Elizabeth Emily Emma Francisco George Hannah Hans Isabel
    Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus Laura
    Linda Lisa Lucas Luis Manuel Margaret Maria María Marie Mark Martin Mary Matthew Michael Michel
    Monika Nancy Nicolas Olivia Patricia Paul Peter Philippe Pierre Richard Robert Sarah Sophie
    Stefan Steven Susan Thomas Ursula William Wolfgang
""".split()

# Preceding words that indicate a value is not PII.
_NON_PII_CUES_BEFORE = (
    "version|release|build|order|invoice|isbn|serial|tracking|section|chapter|page"
)
# Following words that indicate a value is a quantity, organisation or location.
_NON_PII_CUES_AFTER = (
    "km|kg|bytes|dollars|euros|items|inc|ltd|llc|gmbh|university|foundation|airport"
)
# Placeholder or already masked values.
_PLACEHOLDER = r"(?i)^(?:changeme|password|redacted|required|your\w*+|[x*0\W]++)$"

_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]?)?"
_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}+"
_TITLE_CASE = r"\p{Lu}\p{Ll}{1,24}+"
_STREET_TYPES = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive"
_KEY_PREFIXES = "AKIA|ASIA|ghp_|gho_|xox[abp]-|sk-|sk_live_|AIza"
_CARD_ISSUERS = (
    r"^(?:(?:4[0-9]|5[1-5]|6[05])(?:[ -]?[0-9]){14}|3[47](?:[ -]?[0-9]){13})$"
)
_MAIL_DOMAINS = (
    r"(?i)\b(?:gmail|yahoo|hotmail|outlook|icloud|gmx|proton)\b|\b(?:com|org|net|edu)$"
)
_PHONE_CUES = "phone|tel|call|mobile|cell|fax|contact"
_MAIL_CUES = "e-?mail|contact|write|reach"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), compute_luhn_term
    )
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda checksum, term: checksum + term) % 10 == 0
    )
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), passes_luhn
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))

    def update_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0), F.lit(0), update_mod97
        )
        == 1
    )


def _regex_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class PiiKind:
    """A PII category: a permissive `pattern` for finding candidates, plus labeler configuration.

    `valid` checks the strict format or checksum, `listed` matches gazetteer entries, and `cues`
    matches preceding context keywords. `needs` is a prefilter: only texts that match it are
    searched. A valid span of a `base` kind is always treated as PII, regardless of the votes.
    """

    name: str
    pattern: str
    cues: str
    valid: Callable[[Column], Column] | None = None
    listed: str | None = None
    needs: str = "[0-9]"
    base: bool = False


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _MAIL_CUES,
        valid=lambda value: F.lit(True),
        listed=_MAIL_DOMAINS,
        needs="@",
        base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "ip|address|host|client|server|from",
        valid=_regex_matcher(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "card|visa|mastercard|amex|credit|debit",
        valid=_is_card_number,
        listed=_CARD_ISSUERS,
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _PHONE_CUES,
        valid=lambda value: F.length(_extract_digits(value)).between(10, 15),
        listed=r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
        base=True,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _PHONE_CUES,
        valid=_regex_matcher(r"^\(?[2-9]"),
    ),
    PiiKind(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "ssn|social security|tax id",
        valid=_regex_matcher(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "iban|account|bank|transfer",
        valid=_is_iban,
        listed="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
    ),
    PiiKind(
        "account",
        r"(?<![\w.])[0-9]{8,19}+(?!\w)",
        "account|card|passport|licen[cs]e|customer|member|patient",
    ),
    PiiKind(
        "birth_date",
        rf"\b(?:[0-9]{{1,4}}[./-][0-9]{{1,2}}[./-]|{_MONTH} [0-9]{{1,2}}, )[0-9]{{2,4}}\b",
        "born|birth|birthday|dob",
    ),
    PiiKind(
        "street",
        rf"\b[0-9]{{1,5}}+(?: {_TITLE_CASE}){{2,4}}+",
        "address|lives at|resides at|ship to",
        listed=rf" (?:{_STREET_TYPES})\b",
    ),
    PiiKind(
        "secret",
        r"(?<=[=:][ \"']{0,2})[A-Za-z0-9_+!#$%*-][\w+/!#$%*-]{7,}+",
        "password|passwd|pwd|secret|token|api.?key",
        needs="[=:]",
    ),
    PiiKind(
        "access_key",
        rf"(?<![\w-])(?:{_KEY_PREFIXES})[\w-]{{16,}}+",
        "key|token|secret|bearer",
        valid=_regex_matcher("^.{4,}[0-9A-Z]"),
        listed=r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[po]_\w{36}|AIza[\w-]{35})$",
        needs="[_-]|A[KSI]",
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        _MAIL_CUES,
        listed=_MAIL_DOMAINS,
        needs=r"[\[(]at",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})"
        rf"(?:(?<=\b(?:Mr|Mrs|Ms|Dr|Prof)\. ){_TITLE_CASE}(?: {_TITLE_CASE})?"
        rf"|(?!Dear ){_TITLE_CASE}(?: {_TITLE_CASE}){{1,2}}+)(?!\p{{L}})",
        r"mr|mrs|ms|dr|prof|dear|name is|name:|signed|regards",
        listed=rf"(?:^| )(?:{'|'.join(GIVEN_NAMES)}) ",
        needs=r" \p{Lu}",
    ),
)


def apply_labelers(
    kind_idx: Column, value: Column, before: Column, after: Column
) -> dict[str, Column]:
    """Return each labeler's vote on a `PII_KINDS[kind_idx]` span: 1 (PII), -1 (not PII), 0 (abstain)."""

    def dispatch_by_kind(build_expr: Callable[[PiiKind], Column | None]) -> Column:
        branches = [
            (kind_idx == index, build_expr(kind))
            for index, kind in enumerate(PII_KINDS)
        ]
        first, *rest = [branch for branch in branches if branch[1] is not None]
        return reduce(lambda acc, branch: acc.when(*branch), rest, F.when(*first))

    def has_preceding_cue(cues: str) -> Column:
        return before.rlike(
            rf"(?i)(?<![a-z])(?:{cues})(?![a-z])\W*+(?:\w++\W++){{0,2}}$"
        )

    is_valid = dispatch_by_kind(lambda kind: kind.valid(value) if kind.valid else None)
    in_gazetteer = dispatch_by_kind(
        lambda kind: value.rlike(kind.listed) if kind.listed else None
    )
    has_non_pii_suffix = after.rlike(rf"(?i)^ ?(?:{_NON_PII_CUES_AFTER})\b")
    votes = {
        "regex": is_valid.cast("int") * 2 - 1,
        "gazetteer": F.when(value.rlike(_PLACEHOLDER), -1).when(in_gazetteer, 1),
        "cue": F.when(dispatch_by_kind(lambda kind: has_preceding_cue(kind.cues)), 1),
        "counter_cue": F.when(
            has_preceding_cue(_NON_PII_CUES_BEFORE) | has_non_pii_suffix, -1
        ),
    }
    return {name: F.zeroifnull(vote) for name, vote in votes.items()}
