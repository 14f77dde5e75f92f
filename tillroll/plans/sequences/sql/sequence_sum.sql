SELECT seq_id, total FROM ${sequence_statistics}
