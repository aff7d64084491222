SELECT code AS fault_sk, code AS dtc_code, fault.description AS fault_name, fault.risk_level,
    coalesce(MAP {1: '一般故障(L1)', 2: '严重故障(L2)', 3: '致命故障(L3)'}[fault.risk_level], '未知') AS risk_level_desc,
    fault.system_module AS system_source, fault.solution_guide
FROM code_books WHERE kind = 'FAULT' QUALIFY dt = max(dt) OVER ()
