"""Input table schemas and listing key columns."""

# `sample_id` identifies a product and is not unique. A listing is one row of one catalog split.
LISTING_KEY = ("split", "line_no")
LISTING_ID_COLUMNS = (*LISTING_KEY, "sample_id")

RAW_LISTING_SCHEMA = "sample_id bigint, catalog_content string, image_link string, price double, brand string"
TRAIN_LISTING_SCHEMA = f"line_no bigint, {RAW_LISTING_SCHEMA}"
TEST_LISTING_SCHEMA = "line_no bigint, sample_id bigint, catalog_content string, image_link string, brand string"
BINARY_FILE_SCHEMA = "file_path string, modified_at timestamp_ntz, content binary"
MODEL_SCORES_SCHEMA = "log_a double, log_b double, log_c double"

TABLE_SCHEMAS = {
    "catalog_train": TRAIN_LISTING_SCHEMA,
    "catalog_test": TEST_LISTING_SCHEMA,
    "catalog_files": "file_name string, content binary",
    "link_replies": "url string, attempt int, status int, body binary, error_text string, latency_ms int",
    "image_files": BINARY_FILE_SCHEMA,
    "image_vectors": "vector_no bigint, sample_id bigint, vec array<float>",
    "oof_scores": f"sample_id bigint, fold int, price_true double, {MODEL_SCORES_SCHEMA}",
    "test_scores": f"sample_id bigint, fold int, {MODEL_SCORES_SCHEMA}",
    "loss_log": "run_id bigint, model string, fold int, round_no int, val_rmse double",
    "tree_nodes": "tree_id bigint, node_no int, model string, fold int, feature string, gain double",
    "stop_words": "word string",
}

# Dimension of the vectors in the `image_vectors` table.
IMAGE_VECTOR_DIM = 160
