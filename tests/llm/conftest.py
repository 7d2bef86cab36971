import json

import pytest


@pytest.fixture(scope="session")
def word_tokenizer(tmp_path_factory):
    """A word tokenizer with a letter vocabulary, made for the tests."""
    letters = "abcdefghijklmnopqrstuvwxyz0123456789.,'!Ġ"
    vocab = {t: i + 2 for i, t in enumerate([*letters, *(f"{c}</w>" for c in letters), "th", "the</w>"])}
    spec = {
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "post_processor": None, "decoder": None,
        "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
        "pre_tokenizer": {"type": "Split", "pattern": {"Regex": r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        "model": {
            "type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None, "end_of_word_suffix": "</w>",
            "fuse_unk": False, "byte_fallback": False, "vocab": vocab, "merges": ["t h", "th e</w>"],
        },
    }
    path = tmp_path_factory.mktemp("tokenizer") / "words.json"
    path.write_text(json.dumps(spec))
    return str(path)
