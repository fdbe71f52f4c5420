"""Five labeling functions (labelers) and additional binary features for PII candidates.

All are SQL expressions over one element of :func:`gridhaul.llm.pii_candidates.extract_candidates`. A labeler has
positive and negative patterns per kind. A negative match takes precedence; if neither matches, it abstains.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridhaul.llm.pii_candidates import PII_KINDS


def _keyword_pattern(words: str) -> str:
    return rf"(?iu)\b(?:{'|'.join(words.split())})\b"


# Common and invalid formats for each PII kind.
_COMMON_FORMATS = {
    "email": r"[@\[(].*[.\])] ?[A-Za-z]{2,10}$",
    "ip": r"^([0-9]{1,3}\.){3}[0-9]{1,3}$",
    "card": r"^[0-9]{4}([ -])[0-9]{4,6}\1[0-9]{4,5}(\1[0-9]{4})?$",
    "phone": r"^(\+[0-9]{1,3} ?)?(\([0-9]{2,5}\) ?|[0-9]{3}[.-])[0-9]{3,4}[ .-][0-9]{4}$",
    "ssn": r"^[0-8]",
    "secret": r"^(?=.*[0-9])(?=.*[A-Za-z]).{10}",
}
_INVALID_FORMATS = {
    "ip": r"[0-9]{4}",
    "card": r"^([ -]?[0-9]){1,12}$|^([ -]?[0-9]){20}",
    "ssn": r"^(000|666|9)|-00-|0000$",
    "name": r"^(\S+) \1$",
    "secret": r"^[$<{%*]|\(|^[a-z]+$",
}

# Gazetteers: common email TLDs, card issuer prefixes, calling codes, given names and API key prefixes.
_GIVEN_NAMES = (
    "ahmed alice ana andrew anna anne antonio barbara bob carlos carmen charles daniel david elena elizabeth emily "
    "emma fatima hans james jane jean jennifer john jose josé joseph juan julia klaus laura linda luis maria maría "
    "marie mary michael mohammed olga patricia paul peter pierre priya richard robert sarah sophie susan thomas wei"
)
_POSITIVE_GAZETTEER = {
    "email": _keyword_pattern("com de edu es fr gov io net org uk") + "$",
    "card": r"^(4|5[1-5]|3[47]|6011)",
    "phone": r"^\+(1|33|34|39|44|49|52|81|86|91)\b",
    "name": "^" + _keyword_pattern(_GIVEN_NAMES),
    "secret": r"^(AKIA|AIza|ghp_|sk-|sk_live_|xox[bp]-)",
}
# Known false positives: reserved IP addresses, unissued card prefixes, toll-free numbers, stop words, placeholders.
_NEGATIVE_GAZETTEER = {
    "ip": r"^(0|127|255)\.",
    "card": r"^[01789]",
    "phone": r"^\(?8(00|88|77)\b",
    "name": _keyword_pattern(
        "a an and as at by das de der die dr el en for in is it la le les los mr mrs ms new of on the this to und with"
    ),
    "secret": "(?i)changeme|example|placeholder|redacted|xxxx|your",
}

# Keywords shortly before a span that indicate either its PII kind or a false positive.
_POSITIVE_CUES_BEFORE = {
    "email": "contact email mail write",
    "ip": "address client host ip",
    "card": "amex card carte credit debit karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon teléfono téléphone",
    "ssn": "ssn security taxpayer",
    "name": "dear dr frau herr madame monsieur mr mrs ms name patient regards señor señora signed sincerely",
}
_NEGATIVE_CUES_BEFORE = (
    "build invoice isbn order part release serial sku tracking version"
)
# Keywords directly after a span that either confirm its kind or indicate a location, organization or quantity.
_POSITIVE_CUES_AFTER = {
    "card": "cvc cvv exp expires",
    "phone": "ext extension",
    "name": "born lives said says wrote",
}
_NEGATIVE_CUES_AFTER = "airport avenue bytes college dollars euros foundation gmbh hospital inc kg km ltd street units university"

LABELERS = ("form", "check", "gazetteer", "context before", "context after")


def apply_labelers(candidate: Column) -> list[Column]:
    """Return one vote per labeler in ``LABELERS``: 1 (PII), -1 (not PII) or 0 (abstain)."""
    gap_before = r"\W{0,3}(\w{1,8}\W{1,3}){0,2}$"
    gap_after = r"^[ ,]{1,2}"
    cues_before = {
        kind: _keyword_pattern(words)
        + (r"\W{0,3}(is )?$" if kind == "name" else gap_before)
        for kind, words in _POSITIVE_CUES_BEFORE.items()
    }
    cues_after = {
        kind: gap_after + _keyword_pattern(words)
        for kind, words in _POSITIVE_CUES_AFTER.items()
    }
    return [
        _vote(candidate, "value", _COMMON_FORMATS, _INVALID_FORMATS),
        candidate["base"].cast("int") - candidate["failed"].cast("int"),
        _vote(candidate, "value", _POSITIVE_GAZETTEER, _NEGATIVE_GAZETTEER),
        _vote(
            candidate,
            "before",
            cues_before,
            _keyword_pattern(_NEGATIVE_CUES_BEFORE) + gap_before,
        ),
        _vote(
            candidate,
            "after",
            cues_after,
            gap_after + _keyword_pattern(_NEGATIVE_CUES_AFTER),
        ),
    ]


def extract_features(candidate: Column) -> list[Column]:
    """Return binary features not used by the labelers, so the classifier can decide when votes are inconclusive."""
    return [
        *(candidate["kind"] == kind for kind in PII_KINDS),
        candidate["before"].rlike(r"[:=][\s\"']*\z"),
        candidate["before"].rlike(r"(^|[.!?\n])\s*\z"),
        candidate["after"].rlike(r"^ \p{Lu}"),
        candidate["value"].rlike(r"^[0-9]+$"),
        F.length(candidate["value"]) >= 20,
    ]


def _vote(
    candidate: Column,
    field: str,
    positive: Mapping[str, str],
    negative: Mapping[str, str] | str,
) -> Column:
    def matches(patterns: Mapping[str, str] | str) -> Column:
        if isinstance(patterns, str):
            return candidate[field].rlike(patterns)
        return F.coalesce(
            *(
                F.when(candidate["kind"] == kind, matches(pattern))
                for kind, pattern in patterns.items()
            )
        )

    return F.when(matches(negative), -1).when(matches(positive), 1).otherwise(0)
