"""Rules and weights used by the predefined corpus queries and the corpus pipeline."""

from haulshare.llm.mixing import MixtureLevel

# Texts scoring below this threshold match no known language and are dropped by the pipeline.
MIN_LANGUAGE_SCORE = 0.3

# URL rules as (verdict, host, path) tuples.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Hostname keywords that identify gambling, adult, drug and advertising sites.
BLOCKED_HOST_WORDS = (
    "casino",
    "bets",
    "betting",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "ads",
    "adserver",
    "spam",
)

# Byte-level and SentencePiece vocabulary files for token alignment, relative to TOKENIZER_DIR.
TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Sources by domain. Unlisted sources default to general web text.
DEFAULT_DOMAIN = "web"
DOMAIN_SOURCES = {
    "encyclopedias": ("src8", "src9", "src10", "src11", "src12"),
    "books": ("src13", "src14", "src15", "src16"),
    "forums": ("src17", "src18", "src19"),
}

# Target mixture weights. The token budget equals the corpus size, and each document is sampled at most twice.
MIXTURE = (
    MixtureLevel(
        "domain", {"web": 0.4, "encyclopedias": 0.25, "books": 0.2, "forums": 0.15}
    ),
    MixtureLevel(
        "lang", {"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.18}, other_weight=0.05
    ),
    MixtureLevel("source"),
)
MAX_EPOCHS = 2
