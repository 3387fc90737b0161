"""Synthetic training examples for the PII tagger, built by inserting fake PII into corpus text.

Corpora rarely have PII annotations. Corpus lines provide background text, synthetic mentions cover
cues and repeats, and hard negatives show that capitalisation or digits alone imply no entity.
"""

import random
import string
from collections.abc import Sequence

from hirewood.llm.pii_patterns import Span, find_evidence_spans, luhn_sum

Example = tuple[str, list[Span]]

# Context cues that typically introduce each kind of PII.
CUES = {
    "name": (
        *(
            "Mr. {}",
            "Mr {}",
            "Mrs. {}",
            "Mrs {}",
            "Ms. {}",
            "Dr. {}",
            "Dr {}",
            "Prof. {}",
        ),
        *(
            "my name is {}",
            "Name: {}",
            "Dear {},",
            "signed by {}",
            "written by {}",
            "Regards, {}",
        ),
    ),
    "phone": (
        "call {}",
        "Phone: {}",
        "tel. {}",
        "Tel: {}",
        "mobile {}",
        "phone number {}",
    ),
    "card": ("card {}", "card number {}", "Visa: {}"),
    "email": ("mail {}", "Email: {}"),
    "ip": ("IP {}", "IP address {}"),
    "secret": (
        *(
            'token = "{}"',
            "token: {}",
            "password: {}",
            "password is {}",
            "api_key = {}",
        ),
        *("passwd={}", "secret={}", '"access_token": "{}"', "Bearer {}"),
    ),
}

# Punctuation that may surround a cue word.
CUE_MARKS = ":,\"'{"

# Value formats, where # is a digit placeholder.
_PHONE_FORMATS = (
    "###-####",
    "###-###-####",
    "(###) ###-####",
    "0## #######",
    "+1 (###) ###-####",
)
_NUMBER_FORMATS = (
    *(
        "#",
        "##",
        "####",
        "#.#",
        "#.#.##",
        "####-##-##",
        "##:##",
        "###-###",
        "#######",
        "#" * 13,
    ),
    *(
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "3##.###.##.#",
        "+## ###",
    ),
)
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "in {Word}",
        "the {Word} {Word}",
        "the {WORD} {Word} {Word}, {word}",
        "is {Word}",
    ),
    *(
        "by {Word}",
        "{word}. {Word}",
        "{WORD}!! {WORD}!!",
        "{word} {number}",
        "number {number}",
    ),
    *("is {number}", "{word} {key}", "{word}{word}{word}{word}", "| {Word} |"),
)


def cue_phrases() -> dict[tuple[str, ...], str]:
    """Map the last one or two words of each cue, normalised for tagger lookup, to its PII kind."""
    return {
        tuple(
            word.strip(CUE_MARKS)
            for word in cue.lower().replace("=", " ").split()[-3:-1]
        ): kind
        for kind, cues in CUES.items()
        for cue in cues
    }


def generate_synthetic_examples(
    lines: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate `count` short labelled texts, using random words as filler if `lines` is empty."""
    rng = random.Random(seed)
    return [_generate_example(lines, rng) for _ in range(count)]


def _generate_example(lines: Sequence[str], rng: random.Random) -> Example:
    kind, cue = rng.choice([(kind, cue) for kind, cues in CUES.items() for cue in cues])
    value = _generate_pii_value(kind, rng)
    hard_negative = _generate_hard_negative(rng)
    if find_evidence_spans(value) and rng.random() < 0.7:
        cue = "{}"
    short_form = value.split(" ")[-1] if kind in ("name", "phone") else value
    parts = [(cue, value), *[("{}", short_form)] * rng.choice([0, 0, 1, 2, 5])]
    parts += [(hard_negative, "")] * rng.choice([1, 1, 2]) + [
        (cue.format(_generate_word(rng)), "")
    ]
    rng.shuffle(parts)

    text, spans = "", []
    for template, mention in parts:
        prefix, _, suffix = template.partition("{}")
        text += f"{_sample_filler_text(lines, rng)} {prefix}"
        spans += (
            [Span(kind, len(text), len(text) + len(mention), False)] if mention else []
        )
        text += mention + suffix + rng.choice([" ", " ", " ", ", ", ". "])
    return text, spans + find_evidence_spans(text)


def _sample_filler_text(lines: Sequence[str], rng: random.Random) -> str:
    words = (
        rng.choice(lines).split() if lines else [_generate_word(rng) for _ in range(6)]
    )
    start = rng.randrange(len(words) + 1)
    return " ".join(words[start : start + rng.randint(0, 9)])


def _generate_pii_value(kind: str, rng: random.Random) -> str:
    if kind == "name":
        return " ".join(_generate_word(rng).title() for _ in range(rng.randint(1, 2)))
    if kind == "phone":
        return _fill_digit_placeholders(rng.choice(_PHONE_FORMATS), rng)
    if kind == "card":
        digits = _fill_digit_placeholders("#" * 15, rng)
        digits += str(-luhn_sum(digits + "0") % 10 if rng.random() < 0.6 else 0)
        return rng.choice(["", " ", "-"]).join(
            digits[i : i + 4] for i in range(0, 16, 4)
        )
    if kind == "email":
        return (
            f"{_generate_word(rng)}@{_generate_word(rng)}{rng.choice(['.example', ''])}"
        )
    if kind == "ip":
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    return (
        _generate_vendor_key(rng) if rng.random() < 0.25 else _generate_generic_key(rng)
    )


def _generate_vendor_key(rng: random.Random) -> str:
    alphabet = rng.choice([string.ascii_letters, string.ascii_letters + string.digits])
    body = "".join(rng.choices(alphabet, k=36))
    return rng.choice(
        [f"AKIA{body[:16].upper()}", f"ghp_{body}", f"xoxb-{body}", f"AIza{body}"]
    )


def _generate_generic_key(rng: random.Random) -> str:
    alphabet = rng.choice([string.hexdigits[:16], string.ascii_letters + string.digits])
    return "".join(rng.choices(alphabet, k=rng.choice([8, 12, 20, 32, 40]))) + "7"


def _generate_hard_negative(rng: random.Random) -> str:
    word = _generate_word(rng)
    number = _fill_digit_placeholders(rng.choice(_NUMBER_FORMATS), rng)
    key = _generate_generic_key(rng)
    word_fields = {
        "word": _generate_word(rng),
        "Word": word.title(),
        "WORD": _generate_word(rng).upper(),
    }
    return rng.choice(_HARD_NEGATIVE_TEMPLATES).format(
        number=number, key=key, **word_fields
    )


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10)))


def _fill_digit_placeholders(template: str, rng: random.Random) -> str:
    return "".join(
        rng.choice(string.digits) if char == "#" else char for char in template
    )
