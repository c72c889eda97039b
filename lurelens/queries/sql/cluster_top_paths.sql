SELECT cluster_id, path_rank, http_path, hits FROM cluster_path_hits WHERE path_rank <= 50
