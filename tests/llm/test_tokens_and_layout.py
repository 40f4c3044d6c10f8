"""Token ids, packing, SentencePiece offsets and resharding: exact against the libraries and their laws."""

import io
import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from shopflow.llm.packing import fullest, pack_documents, plan_bins
from shopflow.llm.pieces import PieceEncoder, decode_pieces, encode_pieces, read_model
from shopflow.llm.resharding import assign_blocks, cheapest_flow, reshard
from shopflow.llm.seekable import SeekableReader, SeekableWriter
from shopflow.llm.token_files import read_token_files, write_token_files
from shopflow.llm.unit_ids import read_tokenizer, unit_ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_by_units_equal_ids_of_whole_texts(name, tokenizers_dir, odd_texts):
    path = os.path.join(tokenizers_dir, name)
    whole, rng = Tokenizer.from_file(path), random.Random(6)
    parts = (" ", " ", " ", "\n", "\t", "a", "Word", "é", "ß", "İ", "K", "\u0301", "1", "'s", ".", "***", ",", "&", "\xa0")
    mixed = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    for text in (*mixed, *filter(None, odd_texts), "made up<|endoftext|>text <|endoftext|> with  <|endoftext|>\n<|endoftext|>tokens"):
        assert np.frombuffer(unit_ids(read_tokenizer(path)).encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_seekable_file_reads_ranges_and_notices_damage():
    content, file = random.Random(4).randbytes(10_000), io.BytesIO()
    writer = SeekableWriter(file, 999)
    for at in range(0, len(content), 1234):
        writer.write(content[at:at + 1234])
    writer.finish()
    reader = SeekableReader(file)
    assert len(reader.frames) == 11
    for start, length in ((0, 10_000), (998, 2), (999, 999), (9_999, 1), (500, 0)):
        assert reader.read(start, length) == content[start:start + length]
    assert zstandard.ZstdDecompressor().decompressobj(read_across_frames=True).decompress(file.getvalue()) == content
    swapped = list(reader.frames[0])
    swapped[3] ^= 1
    reader.frames[0], reader.last = tuple(swapped), (-1, b"")
    with pytest.raises(ValueError, match="frame 0 is damaged"):
        reader.read(0, 10)


def test_token_files_hold_all_documents_in_order(documents, scratch, tokenizers_dir, odd_texts):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    docs = documents(*[(100 - i, t) for i, t in enumerate(odd_texts)], (50, "again"), (50, "again")).withColumn("ids", F.lit(0))
    index = write_token_files(docs, scratch, read_tokenizer(path), end_id=2)
    got = sorted(read_token_files(index, scratch).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in docs.collect())
    tokenizer, start = Tokenizer.from_file(path), 0
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in got:
        want = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)
    one = read_token_files(index.filter("doc_id = 50"), scratch)
    assert one.count() == 2
    assert write_token_files(docs.limit(0), scratch, read_tokenizer(path), 2).count() == 0


# ------------------------------------------------------------------ packing

def test_fullest_combination_is_the_best_subset():
    rng = random.Random(5)
    for _ in range(100):
        counts = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(5)}
        room, sums = rng.randrange(1, 60), {0}
        for length, copies in counts.items():
            sums |= {s + length * k for s in sums for k in range(copies + 1)}
        chosen = fullest(counts, room)
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= room)
        assert all(c <= counts[n] for n, c in chosen.items())


def test_plan_places_every_piece_once_and_fills_the_bins():
    rng = random.Random(6)
    counts = {n: 1 + 40_000 // n + rng.randrange(50) for n in rng.sample(range(1, 513), 150)}
    slots = plan_bins(counts, 512)
    starts = sorted({s.bin for s in slots})
    following = dict(zip(starts, starts[1:], strict=False))
    placed = dict.fromkeys(counts, 0)
    for slot in slots:
        assert slot.first == placed[slot.length] and slot.offset + slot.length * slot.copies <= 512
        times = following.get(slot.bin, slot.bin + 1) - slot.bin
        placed[slot.length] += slot.copies * times
    bins = starts[-1] + 1
    assert placed == counts
    assert bins <= 1 + -(-sum(n * c for n, c in counts.items()) // 512)


def test_sequences_are_full_and_gapless(documents, tokenizers_dir, odd_texts):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    docs = documents(*odd_texts, *["some words " * n for n in range(60)], (3, "again"), (None, "no id")).withColumn("length", F.lit("x"))
    rows = pack_documents(docs, read_tokenizer(path), end_id=1, capacity=256).collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted((r.doc_id or -1, piece, piece * 256, len(ids[piece * 256:][:256]), zlib.crc32(np.array(ids[piece * 256:][:256], "<u4").tobytes()))
                  for r in docs.collect() for ids in [[*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]]
                  for piece in range(-(-len(ids) // 256)))
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:], strict=False)) and sum(parts[-1]) <= 256
    assert len(sequences) <= 1 + -(-sum(r.length for r in rows) // 256)
    assert pack_documents(docs.limit(0), read_tokenizer(path), 1).count() == 0


# ------------------------------------------------------------------ SentencePiece

def test_pieces_equal_the_library_and_cover_their_bytes(documents, tokenizers_dir, odd_texts):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library, model = SentencePieceProcessor(model_file=path), read_model(path)
    docs = documents(*odd_texts, (None, "no id")).withColumn("ids", F.lit(0))
    rows = decode_pieces(encode_pieces(docs, model), model).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in rows:
        text = texts[r.doc_id]
        pieces = library.encode(text, out_type="proto").pieces
        assert r.ids == [p.id for p in pieces] and r.decoded == library.decode(r.ids)
        assert list(zip(r.bounds, r.bounds[1:], strict=False)) == [(p.begin, p.end) for p in pieces]
    assert len(rows) == docs.count() and encode_pieces(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("trim", [True, False])
def test_normalising_by_character_map_equals_the_library(rules, trim, tokenizers_dir):
    model = sentencepiece_model_pb2.ModelProto.FromString(read_model(os.path.join(tokenizers_dir, "piece_bpe_32k.model")))
    compiled = SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
    model.normalizer_spec.precompiled_charsmap = sentencepiece_model_pb2.NormalizerSpec.FromString(compiled).precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = trim
    own, library = PieceEncoder(model.SerializeToString()), SentencePieceProcessor(model_proto=model.SerializeToString())
    for text in ("plain words", "ＦＵＬＬ width ㍿ x", "  été  ﬁne　½ ", "ｶﾞ ① Ⅳ­soft", "가각 ẞ İ", "tab\tnew\nline", "   ", ""):
        pieces = library.encode(text, out_type="proto").pieces
        ids, bounds = own.encode(text)
        assert ids.tolist() == [p.id for p in pieces], text
        assert list(zip(bounds.tolist(), bounds[1:].tolist(), strict=False)) == [(p.begin, p.end) for p in pieces], text


# ------------------------------------------------------------------ resharding

def test_cheapest_flow_moves_only_what_does_not_fit():
    rng = random.Random(7)
    for _ in range(20):
        sizes = {i: rng.randrange(1000) for i in range(6)}
        total = sum(sizes.values())
        room = {j: (total + j) // 9 for j in range(9)}
        flow = cheapest_flow(sizes, room)
        assert all(sum(v for (i, _), v in flow.items() if i == s) == size for s, size in sizes.items())
        assert all(sum(v for (_, j), v in flow.items() if j == s) <= r for s, r in room.items())
        moved = sum(v for (i, j), v in flow.items() if i != j)
        assert moved == sum(max(0, size - room[i]) for i, size in sizes.items())


def test_blocks_fill_shards_evenly():
    rng = random.Random(8)
    blocks = {(rng.randrange(3), i): rng.randrange(1, 500) for i in range(400)}
    placed, filled = assign_blocks(blocks, 7), [0] * 7
    for block, shard in placed.items():
        filled[shard] += blocks[block]
    assert placed.keys() == blocks.keys() and max(filled) - min(filled) <= 0.001 * max(filled)


def test_resharded_documents_are_whole_with_gapless_slots(documents, odd_texts):
    docs = documents(*odd_texts, *["text " * (n % 7) for n in range(200)], (5, "again"), (None, "no id")).withColumn("slot", F.lit("x"))
    docs = docs.withColumn("old", F.when(F.col("doc_id") % 5 != 0, F.col("doc_id") % 5))
    rows = reshard(docs, "old", 4).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in rows) == sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
    for shard in range(4):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert all(r.size == len((r.text or "").encode()) + 16 for r in rows)
    assert reshard(docs.limit(0), "old", 4).count() == 0
