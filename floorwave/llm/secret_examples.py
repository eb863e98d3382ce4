"""Synthetic training data for the secret tagger, made by injecting random credentials into unlabelled real text.

All values are randomly generated and are not real credentials. Hard negatives are injected as well, so the
tagger learns to distinguish credentials from values such as phone numbers and identifiers.
"""

import re
import string
from random import Random

Span = tuple[int, int]

# In a template, <h40> expands to 40 characters from alphabet h, and <h8-40> to between 8 and 40 characters.
_ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "c": string.ascii_uppercase,
    "u": string.ascii_uppercase + string.digits,
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "w": string.ascii_letters + string.digits + "-_",
    "m": "!#$%&*?|~",
    "p": string.ascii_letters + string.digits * 3 + "!#$%&*",
}
_PLACEHOLDER_PATTERN = re.compile(r"<([a-z])(\d+)(?:-(\d+))?>")

# Templates for machine-generated keys, which are secrets regardless of context.
_KEY_TEMPLATES = [
    "<h32-64>",
    "<a24-48>",
    "<b40>",
    "<b43>=",
    "<b22>==",
    "<w32-48>",
    "AKIA<u16>",
    "ASIA<u16>",
    "AIza<w35>",
    "ghp_<a36>",
    "glpat-<w20>",
    "sk-<a48>",
    "sk_live_<a24>",
    "xoxb-<d12>-<d12>-<a24>",
    "eyJ<w17-33>.eyJ<w30-60>.<w43>",
]
# Templates for passwords, which can only be identified from context.
_PASSWORD_TEMPLATES = ["<p8-16>", "<l4-8><d1-4>", "<c1><l3-7><d2-4>", "<a8-14>"]

# Credential names and the templates for assigning a value to a name.
_CREDENTIAL_NAMES = "password passwd pwd passphrase secret token api_key apikey access_key private_key auth".split()
_ASSIGNMENT_TEMPLATES = [
    '{} = "{}"',
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "{} = '{}'",
    "--{} {}",
    "{} is {}",
    "export {}={}",
]
_AUTH_TEMPLATES = [
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "<l4-8>://<l3-8>:{}@<l2-8>.example.com/<l4>",
]
_TRAILING_PUNCTUATION = ["", "", "", "", ".", ",", ";"]

# Names and templates for non-secret values, used as negative examples.
_NON_SECRET_NAMES = (
    "name host user id version path color timeout phone order date file mode".split()
)
_NON_SECRET_TEMPLATES = [
    "<d1-10>",
    "<d13-19>",
    "<d4> <d4> <d4> <d4>",
    "+<d1-2> (<d3>) <d3>-<d4>",
    "<d3>-<d2-3>-<d4>",
    "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
    "<d4>-<d2>-<d2>T<d2>:<d2>:<d2>Z",
    "<l2-14>.<d1-3>@<l4><d1>.example.com",
    "<l3-8><d0-3>@<l3-8>.org",
    "https://<l3-9><d0-2>.example.com/<l3-9>/<l3-9>-<l3-9>?<l1-4>=<d1-5>",
    "<h8>-<h4>-<h4>-<h4>-<h12>",
    "#<h6>",
    "v<d1>.<d1-2>.<d1-2>",
    "<l3-6><c1><l3-8><c1><l3-8><c1><l2-8>()",
    "<c3-8>_<c3-8>_<c2-8>",
    "<l3-8>_<l3-8>_<l2-8><d0-2>",
    "/<l3>/<l3-8>/<l3-8><d0-2>.<l2-3>",
    "<l2-6><d1-3>",
    "<l0-8><m1-3>",
    "<l3-40>",
    "<c1><l12-36>",
    "<c3-36>",
    "<c1><l0-5> <c1><l0-5> <c1><l0-5> <c1><l0-9>",
]


def inject_credentials(
    text: str, known_spans: list[Span], rng: Random, count: int
) -> tuple[str, list[Span], list[int]]:
    """Insert ``count`` examples between words and return the new text, all secret spans and the insertion offsets.

    ``known_spans`` locates the secrets already in the text, which must not contain whitespace.
    """
    split_points = sorted(
        max(text.rfind(" ", 0, rng.randint(0, len(text))), 0) for _ in range(count)
    )
    insertions = [_generate_insertion(rng) for _ in split_points]
    augmented, spans, offsets, cursor = "", [], [], 0
    for split_point, (prefix, secret, suffix) in zip(
        [*split_points, len(text)], [*insertions, ("", "", "")]
    ):
        shift = len(augmented) - cursor
        spans += [
            (start + shift, end + shift)
            for start, end in known_spans
            if cursor <= start < split_point
        ]
        augmented += text[cursor:split_point] + prefix
        spans += [(len(augmented), len(augmented) + len(secret))] if secret else []
        offsets.append(len(augmented))
        augmented, cursor = augmented + secret + suffix, split_point
    return augmented, spans, offsets[:-1]


def _generate_insertion(rng: Random) -> tuple[str, str, str]:
    """Return a random ``(prefix, secret, suffix)``. Negative examples have an empty secret and their value in the suffix."""
    roll, separator = rng.random(), rng.choice("  \n")
    if roll < 0.15:
        context, templates = "{}", _KEY_TEMPLATES
    elif roll < 0.22:
        context = _fill_template(rng.choice(_AUTH_TEMPLATES), rng)
        templates = _KEY_TEMPLATES + 3 * _PASSWORD_TEMPLATES
    elif roll < 0.5:
        context = _generate_assignment(_CREDENTIAL_NAMES, rng)
        templates = _KEY_TEMPLATES + 3 * _PASSWORD_TEMPLATES
    elif roll < 0.65:
        context = _generate_assignment(_NON_SECRET_NAMES, rng)
        templates = _NON_SECRET_TEMPLATES
    elif roll < 0.72:
        context = f"{rng.choice(_CREDENTIAL_NAMES)} {rng.choice(['is', 'was', 'of', 'for'])} {{}}"
        templates = ["<l2-12>"]
    else:
        context, templates = "{}", _NON_SECRET_TEMPLATES
    prefix, suffix = (
        f"{separator}{context}{rng.choice(_TRAILING_PUNCTUATION)}{separator}".split(
            "{}"
        )
    )
    value = _fill_template(rng.choice(templates), rng)
    return (prefix, value, suffix) if roll < 0.5 else (prefix, "", value + suffix)


def _generate_assignment(names: list[str], rng: Random) -> str:
    name = _fill_template(rng.choice(["", "", "<l2-7>_"]), rng) + rng.choice(names)
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice([name, name, name.upper(), name.title()]), "{}"
    )


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
