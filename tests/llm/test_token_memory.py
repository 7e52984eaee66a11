"""How much memory a task takes while it numbers the words of a block."""

import tracemalloc

import pyarrow as pa

from ledgerline.llm import tokens
from ledgerline.llm.jobs import tokenizer_path


def test_numbering_words_takes_a_few_times_the_text():
    # Made up for the test: texts of 1,000 short words, 800 of them different.
    texts = [" ".join(f"w{(i * 7 + k * k) % 800}" for k in range(1000)) for i in range(1000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(1000), pa.int64()), "text": texts})
    with open(tokenizer_path(), encoding="utf-8") as file:
        run, _ = tokens._numbered(file.read(), 16)
    list(run(iter([batch.slice(0, 1)])))
    tracemalloc.start()
    rows = sum(part.num_rows for part in run(iter([batch])))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert rows == 1000 + 16
    assert peak < 8 * batch.column("text").nbytes
