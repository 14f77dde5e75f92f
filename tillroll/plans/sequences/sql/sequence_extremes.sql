SELECT seq_id, min_value, max_value FROM ${sequence_statistics}
