SELECT seq, ts, channel, viewers, game, message, decoded FROM ({{decoded}})
