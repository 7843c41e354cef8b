"""Where tokenizer files lie."""

from __future__ import annotations

import os


def default_vocabulary() -> str:
    """The word-end BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
