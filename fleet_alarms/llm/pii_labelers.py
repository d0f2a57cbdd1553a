"""PII candidate extraction, and the labelers (labeling functions) that vote on the candidates.

Extraction favours recall. A labeler votes 1 for PII, -1 for not PII, and 0 to abstain.
Individual labelers may be noisy; the `pii` module estimates the accuracy of each.
All patterns run in time linear in the length of the text.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "national_id", "secret", "name", "address")

# The kinds with a format that can be validated.
VALIDATED_KINDS = KINDS[:4]

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@(?P<domain>[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?")
_DIGIT = re.compile("[0-9]")
_NUMBER_FORMATS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9]){12,}+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Loose patterns, whose matches count as PII only if the classifier accepts them. Those requiring a digit come first.
_LOOSE_NUMBERS = (
    (
        "card",
        re.compile(
            r"[0-9](?<![0-9].)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}(?![0-9])"
        ),
    ),
    ("phone", re.compile(r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])")),
    (
        "phone",
        re.compile(r"[1-9](?<![0-9+].)[0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    ),
    (
        "phone",
        re.compile(r"0(?<![0-9+].)[1-9][0-9]{0,3}(?:[ /-][0-9]{2,8}){1,4}(?![0-9])"),
    ),
    (
        "national_id",
        re.compile(r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9])"),
    ),
    ("address", re.compile(r"[1-9](?<![0-9].)[0-9]{0,4}(?: [A-Z][a-z]{1,20}\b){2,4}")),
    (
        "secret",
        re.compile(
            r"(?<![\w-])(?=[\w-]{24})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{24,}+"
        ),
    ),
)
_LOOSE_IP = re.compile(r"\b(?:[0-9A-Fa-f]{1,4}::?){3,7}[0-9A-Fa-f]{1,4}\b")
_LOOSE_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)+"
)
_NAME = re.compile(r"[A-Z][a-zß-ÿ]{1,20}+(?= (?P<last>[A-Z][a-zß-ÿ]{1,20}+)\b)")

_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 3
_WORD = re.compile(r"[^\W\d_]+")

# Gazetteers: common given and family names, stop words for person names, and street types.
_GIVEN_NAMES = frozenset(
    "ahmed alice ana andrea anna antonio barbara carlos carmen charles claire daniel david elena elizabeth emily "
    "emma fatima hans james jane javier jean jennifer john jose juan julia klaus laura linda lucas luis maria "
    "marie mary michael mohammed olivia patricia paul peter pierre priya richard robert sarah sophie susan "
    "thomas wei william".split()
)
_FAMILY_NAMES = frozenset(
    "anderson becker bernard brown chen davis doe dubois dupont fernandez fischer garcia gonzalez hernandez "
    "jackson johnson jones khan kim lee lopez martin martinez meyer miller moore moreau müller nguyen patel "
    "perez rodriguez rossi sanchez schmidt schneider silva singh smith taylor thompson wagner wang weber "
    "williams wilson".split()
)
_COMMON_WORDS = frozenset(
    "airport and avenue bank church city college company county dear dr for from hall hospital in inc lake ltd mr "
    "mrs ms museum new north of park river road saint san school south square street the this university with".split()
)
_STREET_TYPES = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square st street way".split()
)

# Publicly documented access key prefixes.
_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ghp_",
    "github_pat_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Context cues for each kind, and negative cues that indicate non-personal identifiers such as order numbers.
_CUES = {
    "email": frozenset("contact correo courriel email mail reach write".split()),
    "ip": frozenset("address client host ip ipv login server".split()),
    "card": frozenset("amex card carte credit karte mastercard tarjeta visa".split()),
    "phone": frozenset(
        "call cell fax mobile phone tel telefon telephone teléfono téléphone".split()
    ),
    "national_id": frozenset("security social ssn taxpayer".split()),
    "secret": frozenset("apikey auth bearer key passwd password secret token".split()),
    "name": frozenset(
        "contact dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed".split()
    ),
    "address": frozenset("address deliver live lives living resides ship".split()),
}
_NEGATIVE_CUES = frozenset(
    "build checksum commit hash invoice isbn model order part release serial sha sku version".split()
)


class Candidate(NamedTuple):
    """A span with code point offsets and context words. `valid` is None unless it matches a validated format."""

    kind: str
    start: int
    end: int
    valid: bool | None
    text: str
    words_before: list[str]
    word_after: str
    embedded: bool


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield all candidates in `text`. Loose matches fully covered by valid spans are skipped as redundant."""
    strict_spans = list(_validated_spans(text))
    covered = bytearray(len(text))
    for _, start, end, valid in strict_spans:
        if valid:
            covered[start:end] = b"\1" * (end - start)
    loose_spans = [
        (kind, start, end, None)
        for kind, start, end in _loose_spans(text)
        if 0 in covered[start:end]
    ]
    for kind, start, end, valid in strict_spans + loose_spans:
        before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
        after = text[end : end + _CONTEXT_CHARACTERS]
        words_before = _WORD.findall(before.lower())[-_CONTEXT_WORDS:]
        word_after = "".join(_WORD.findall(after.lower())[:1])
        embedded = before[-1:].isalnum() or after[:1].isalnum()
        yield Candidate(
            kind, start, end, valid, text[start:end], words_before, word_after, embedded
        )


def _validated_spans(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Yield the leftmost non-overlapping matches of each validated format, with their validation results."""
    # Scan backwards from each "@" to avoid attempting a match at every position of every word.
    cursor = 0
    for match in _AT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = match.start() + 1
        if match["domain"] and start < match.start():
            cursor = match.end()
            yield "email", start, cursor, True
    if first_digit := _DIGIT.search(text):
        for kind, pattern in _NUMBER_FORMATS.items():
            for match in pattern.finditer(text, max(first_digit.start() - 1, 0)):
                yield kind, *match.span(), _passes_check(kind, match[0])


def _passes_check(kind: str, number: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in number.split(".")
        )
    digit_values = [int(digit) for digit in _DIGIT.findall(number)]
    if kind == "phone":
        return 9 <= len(digit_values) <= 15
    luhn_sum = sum(digit_values[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digit_values[-2::-2]
    )
    return len(digit_values) <= 19 and luhn_sum % 10 == 0


def _loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    patterns = list(_LOOSE_NUMBERS) if _DIGIT.search(text) else []
    if ":" in text:
        patterns.append(("ip", _LOOSE_IP))
    if "[at]" in text or "(at)" in text:
        patterns.append(("email", _LOOSE_EMAIL))
    for kind, pattern in patterns:
        for match in pattern.finditer(text):
            yield kind, *match.span()
    for match in _NAME.finditer(text):
        if match[0] != match["last"]:
            yield "name", match.start(), match.end("last")


def _vote_usual_format(span: Candidate) -> int:
    """Regex: vote on whether the span matches the standard format for its kind."""
    if span.kind == "card":
        return 1 if _passes_check("card", span.text) else -1
    patterns = {
        "email": r".+(?:\.|dot[\])] ?)[a-z]{2,6}",
        "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[23f][0-9a-f]{3}:.+",
        "phone": r"(?:\D*[0-9]){10,12}",
        "national_id": r"(?!000|666|9)...-(?!00)..-(?!0000)....",
    }
    return (
        0
        if span.kind not in patterns
        else 1 if re.fullmatch(patterns[span.kind], span.text) else -1
    )


def _vote_check_digits(span: Candidate) -> int:
    """Regex: vote on whether the span passed validation, abstaining on loose matches."""
    return 0 if span.valid is None else 1 if span.valid else -1


def _vote_placeholder(span: Candidate) -> int:
    """Regex: vote -1 if the span is part of a longer token or has at most two distinct word characters."""
    return -int(span.embedded or len(set(re.findall(r"\w", span.text))) <= 2)


def _vote_gazetteer_prefix(span: Candidate) -> int:
    """Gazetteer: vote 1 if the span starts with a known given name or access key prefix."""
    if span.kind == "name":
        return int(span.text.lower().split()[0] in _GIVEN_NAMES)
    return int(span.kind == "secret" and span.text.startswith(_KEY_PREFIXES))


def _vote_gazetteer_suffix(span: Candidate) -> int:
    """Gazetteer: vote on whether the span ends with a known family name or street type."""
    last_word = span.text.lower().split()[-1]
    if span.kind == "address":
        return 1 if last_word in _STREET_TYPES else -1
    return int(span.kind == "name" and last_word in _FAMILY_NAMES)


def _vote_common_word(span: Candidate) -> int:
    """Gazetteer: vote -1 if a name contains a common word, as it is unlikely to refer to a person."""
    return -int(
        span.kind == "name" and not _COMMON_WORDS.isdisjoint(span.text.lower().split())
    )


def _vote_context_cue(span: Candidate) -> int:
    """Context: vote on whether a cue for the span's kind precedes it. Most names and codes without one are not PII."""
    if not _CUES[span.kind].isdisjoint(span.words_before):
        return 1
    return -int(
        span.kind in ("name", "secret") and not span.text.startswith(_KEY_PREFIXES)
    )


def _vote_negative_cue(span: Candidate) -> int:
    """Context: vote -1 if either of the two preceding words indicates a non-personal identifier."""
    return -int(not _NEGATIVE_CUES.isdisjoint(span.words_before[-2:]))


LABELERS = {
    "usual_format": _vote_usual_format,
    "check_digits": _vote_check_digits,
    "placeholder": _vote_placeholder,
    "listed_start": _vote_gazetteer_prefix,
    "listed_end": _vote_gazetteer_suffix,
    "common_word": _vote_common_word,
    "announced": _vote_context_cue,
    "announced_as_thing": _vote_negative_cue,
}
