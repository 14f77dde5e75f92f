SELECT seq_id, odd_total AS total FROM ${sequence_statistics}
