SELECT code, description FROM codebook
