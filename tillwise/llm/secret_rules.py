"""Regex rules for detecting secrets."""

from typing import NamedTuple


class SecretRule(NamedTuple):
    """A regex rule for one kind of secret.

    ``pattern`` must be valid in both Java and Python and must not match the empty string. Matches
    are leftmost and non-overlapping. Those whose capture ``group`` is shorter than ``min_length``
    are then discarded.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Generic secret patterns.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        # Match through the END line. Stopping at any five dashes keeps the search linear.
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,40}-----"
        # For a truncated key, match its headers and Base64 body, allowing escaped newlines.
        r"|(?:(?:\s|\\[rn])*+"
        r"(?:(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+|[A-Za-z0-9+/=]{16,}+))*+)",
    ),
    SecretRule("session_access", r"\bASIA[A-Z0-9]{16}\b"),
    SecretRule(
        "github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    SecretRule("gitlab", r"\bglpat-[A-Za-z0-9_-]{20,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("slack_webhook", r"hooks\.slack\.com/services/[A-Za-z0-9/]{20,}"),
    SecretRule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("google_api", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("sendgrid", r"\bSG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43}"),
    SecretRule("npm", r"\bnpm_[A-Za-z0-9]{36}"),
    SecretRule("pypi", r"\bpypi-AgE[A-Za-z0-9_-]{50,}"),
    SecretRule("hugging_face", r"\bhf_[A-Za-z0-9]{34,}"),
    SecretRule("storage_account", r"AccountKey=[A-Za-z0-9+/]{40,}={0,2}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule(
        "authorization", r"(?i)authorization: (?:bearer|basic) [a-z0-9+/_.=~-]{16,}"
    ),
    SecretRule("url_password", r"://[^\x00-\x20/:@]*+:[^\x00-\x20/@]{3,}+@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
