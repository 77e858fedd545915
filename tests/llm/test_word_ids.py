"""Token ids put together from words equal those of the whole text."""

import os

import pyarrow as pa
from tokenizers import Tokenizer

from revtrail.llm.id_files import WordIds


def test_ids_from_words_equal_those_of_the_text():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", " \n\n", "It's done, isn't it. Yes... A.B, c.,", "a\tb  c\r\n'S é x ́", "Été déjà vu, École. œuvre",
             "İ Σας ΣΑΣ", "٣ 12.5, 7.", "end.", " lead", "trail , ", "<|endoftext|> 漢字 🙂"]
    words = WordIds(tokenizer)
    for _ in range(2):  # the second time all words are known
        found = words.encode(pa.array(texts))
        assert [x.tolist() for x in found] == [tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]
