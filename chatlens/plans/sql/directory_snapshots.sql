{{snapshots}}
