"""Synthetic labelled credentials for teams that have no training data of their own yet.

Values are random characters in the publicly documented formats of common tokens. None is a real credential.
"""

import random
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

_ALPHANUMERIC = ascii_letters + digits
_URL_SAFE = _ALPHANUMERIC + "-_"

# Each format is a sequence of parts: either a literal string or an (alphabet, length) pair to sample from.
CREDENTIAL_FORMATS = {
    "github_token": ("gh", ("pousr", 1), "_", (_ALPHANUMERIC, 36)),
    "gitlab_token": ("glpat-", (_URL_SAFE, 20)),
    "npm_token": ("npm_", (_ALPHANUMERIC, 36)),
    "slack_token": (
        "xox",
        ("bp", 1),
        "-",
        (digits, 12),
        "-",
        (digits, 13),
        "-",
        (_ALPHANUMERIC, 24),
    ),
    "stripe_key": (("sr", 1), "k_live_", (_ALPHANUMERIC, 24)),
    "google_api_key": ("AIza", (_URL_SAFE, 35)),
    "aws_session_key": ("ASIA", (ascii_uppercase + digits, 16)),
}


def generate_starter_credentials(
    spark: SparkSession, samples_per_label: int = 500, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of synthetic credentials with ``label`` and ``value`` columns."""
    rng = random.Random(seed)
    rows = [
        (label, generate_credential(label, rng))
        for label in CREDENTIAL_FORMATS
        for _ in range(samples_per_label)
    ]
    return spark.createDataFrame(rows, "label string, value string")


def generate_credential(label: str, rng: random.Random) -> str:
    """Generate a random credential in the format for ``label``."""
    parts = (
        part if isinstance(part, str) else "".join(rng.choices(part[0], k=part[1]))
        for part in CREDENTIAL_FORMATS[label]
    )
    return "".join(parts)
