SELECT * FROM trade_flows
