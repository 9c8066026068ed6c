{{operators/staged_rows}}
