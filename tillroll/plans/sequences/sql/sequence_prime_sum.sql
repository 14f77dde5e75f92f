SELECT seq_id, prime_total AS total FROM ${sequence_statistics}
