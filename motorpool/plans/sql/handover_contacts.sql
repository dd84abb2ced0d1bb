SELECT bid, eid, ename, ephone FROM handover LEFT JOIN employees USING (eid)
