-- Every value of the profiled tables as text, with its row and its column's type.
SELECT 'ledger_notes' AS table_name, column_name, cell.*
FROM (UNPIVOT (SELECT {'row_id': row_id, 'data_type': typeof(COLUMNS(*)), 'cell_text': COLUMNS(*)::VARCHAR}
    FROM ledger_notes)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
UNION ALL SELECT 'claim_tracker', column_name, cell.*
FROM (UNPIVOT (SELECT {'row_id': row_id, 'data_type': typeof(COLUMNS(*)), 'cell_text': COLUMNS(*)::VARCHAR}
    FROM claim_tracker)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
UNION ALL SELECT 'port_calls', column_name, cell.*
FROM (UNPIVOT (SELECT {'row_id': row_id, 'data_type': typeof(COLUMNS(*)), 'cell_text': COLUMNS(*)::VARCHAR}
    FROM port_calls)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
UNION ALL SELECT 'complaints', column_name, cell.*
FROM (UNPIVOT (SELECT {'row_id': row_id, 'data_type': typeof(COLUMNS(*)), 'cell_text': COLUMNS(*)::VARCHAR}
    FROM complaints)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
