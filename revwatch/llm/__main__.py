"""Command-line interface for the corpus jobs: `python -m revwatch.llm NAME DATA_DIR`."""

from revwatch.cli import build_batch_parser, main
from revwatch.llm.bpe import run_bpe_round_trip
from revwatch.llm.extraction import run_main_text
from revwatch.llm.licenses import run_license_scan
from revwatch.llm.packing import run_sequence_packing
from revwatch.llm.quality import run_quality_rules
from revwatch.llm.search import run_top_inner_products
from revwatch.llm.sharding import run_balanced_shards
from revwatch.llm.simhash import run_simhash_groups
from revwatch.llm.substrings import run_substring_dedup
from revwatch.llm.token_files import run_token_files

JOBS = (
    run_main_text,
    run_license_scan,
    run_quality_rules,
    run_simhash_groups,
    run_substring_dedup,
    run_top_inner_products,
    run_balanced_shards,
    run_bpe_round_trip,
    run_sequence_packing,
    run_token_files,
)
PARSER = build_batch_parser(
    "python -m revwatch.llm", "Prepare a text corpus on Spark.", JOBS
)

if __name__ == "__main__":
    main(parser=PARSER)
