SELECT doc_id AS point_id, len(split(text, ' '))::DOUBLE AS x, n_chars::DOUBLE AS y FROM documents
