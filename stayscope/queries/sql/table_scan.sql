SELECT * FROM dw_fact
