"""Labelled examples of well-known credential formats, used to bootstrap a scan without labels.

Keys in a corpus are labelled only when they follow a credential keyword, so a format may have too
few examples to learn from. These examples are synthetic: random characters in published formats.
"""

import random
import string

_ALPHANUMERIC = string.ascii_letters + string.digits
_URL_SAFE = _ALPHANUMERIC + "_-"
_BASE32 = string.ascii_uppercase + "234567"

# Each format's published prefixes, and the alphabet and length of each dash-separated segment.
PUBLISHED_FORMATS = {
    "aws_session": (["ASIA"], [(_BASE32, 16)]),
    "github": (["ghp_", "gho_", "ghs_", "ghu_"], [(_ALPHANUMERIC, 36)]),
    "gitlab": (["glpat-"], [(_URL_SAFE, 20)]),
    "google_api": (["AIza"], [(_URL_SAFE, 35)]),
    "hugging_face": (["hf_"], [(string.ascii_letters, 34)]),
    "npm": (["npm_"], [(_ALPHANUMERIC, 36)]),
    "secret_key": (["sk-"], [(_ALPHANUMERIC, 48)]),
    "slack": (
        ["xoxb-", "xoxp-"],
        [(string.digits, 12), (string.digits, 13), (_ALPHANUMERIC, 24)],
    ),
    "stripe": (["sk_live_", "rk_live_"], [(_ALPHANUMERIC, 24)]),
}


def generate_synthetic_credentials(
    per_format: int = 200, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate `per_format` (format name, key) pairs for each format, reproducibly from `seed`."""
    rng = random.Random(seed)

    def generate_key(prefixes: list[str], segments: list[tuple[str, int]]) -> str:
        body = (
            "".join(rng.choices(alphabet, k=length)) for alphabet, length in segments
        )
        return rng.choice(prefixes) + "-".join(body)

    formats = PUBLISHED_FORMATS.items()
    return [
        (name, generate_key(*spec)) for name, spec in formats for _ in range(per_format)
    ]
