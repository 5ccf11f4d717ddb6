SELECT poll_id, poll_ts, pages, entries, valid, poll_no, epoch, sweep FROM ({{polls}})
