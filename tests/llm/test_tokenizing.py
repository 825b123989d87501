import os
from array import array

from sparkmine.llm.tokenizing import WordEncoder

# Made-up texts with marks, special tokens, unusual letters and white space.
TEXTS = [
    "A.", "Word, word; WORD!", "thing.%%% a###", "İstanbul. İ.", "Σας ΟΔΟΣ.", "<|endoftext|>. A<|ENDOFTEXT|>b",
    "it's. 'Serene, don't!!! x²½. ª.", "a\tb.\r\nc,\n\nÉÀ, é.", "ﬁn. K. ŉa ſ. ẞ.", "", " ", "a.. b.,  _a_. 1a, a1,", "a\xa0b. \x1cc.",
]


def test_ids_are_those_of_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    want = [array("I", one.ids).tobytes() for one in Tokenizer.from_file(path).encode_batch(TEXTS, add_special_tokens=False)]
    encoder = WordEncoder(path)
    assert encoder.encode(TEXTS) == want
    # The second time, the words are known.
    assert encoder.encode([*TEXTS, None]) == [*want, b""]
