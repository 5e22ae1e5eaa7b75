SELECT s.symbol_id, m.row_id, s.symbol, s.name, s.exchange_id, s.source_id, m.symbol AS staged_symbol,
       m.description AS staged_description, m.source_id AS staged_source_id, m.file_id AS staged_file_id
FROM symbols s JOIN stage_manual m ON upper(trim(m.symbol, ' ')) = upper(trim(s.symbol, ' '))
