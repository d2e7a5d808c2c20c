"""A plain-Python decoder of feed lines, used to check the Spark decoder.

It follows the same rules with Python's json module, one line at a time; it
is only fit for small test inputs.
"""
import json, re, math, datetime as dt

WS = re.compile(r'[ \t\n\x0b\f\r]*')
SALE_TEXT = ("event_id","event_type","event_time","product_name","category","customer_id")
SALE_INT = {"product_id":(0,2**63-1),"quantity":(0,2**32-1),"store_id":(0,2**32-1),"cashier_id":(0,2**32-1)}
SALE_MONEY = ("price","discount","total")
MOV_TEXT = ("event_id","event_type","event_time","product_name","category","warehouse","movement_type","source","responsible")
MOV_INT = {"product_id":(0,2**63-1),"quantity":(-2**31,2**31-1)}

def parse_time(t):
    if not isinstance(t, str): return None
    t = t.strip(" \t\n\x0b\f\r")
    m = re.fullmatch(r'(\d{4})-(\d{2})-(\d{2})([ T])(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?', t, re.A)
    try:
        if m:
            y,mo,d,_,h,mi,s,fr,z = m.groups()
            if int(s) > 59: return None
            base = dt.datetime(int(y),int(mo),int(d),int(h),int(mi),int(s))
            off = 0
            if z and z != 'Z':
                sg = -1 if z[0]=='-' else 1
                zh, zm = int(z[1:3]), int(z[4:6])
                if zh > 23 or zm > 59: return None
                off = sg*(zh*3600+zm*60)
            return base - dt.timedelta(seconds=off)
        if re.fullmatch(r'\d{9,10}', t, re.A):
            return dt.datetime(1970,1,1) + dt.timedelta(seconds=int(t))
        for pat in (r'(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})', r'(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2}):(\d{2})'):
            m = re.fullmatch(pat, t, re.A)
            if m:
                d,mo,y,h,mi,s = map(int, m.groups())
                if s > 59: return None
                return dt.datetime(y,mo,d,h,mi,s)
        m = re.fullmatch(r'(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})', t, re.A)
        if m:
            y,mo,d,h,mi,s = map(int, m.groups())
            if s > 59: return None
            return dt.datetime(y,mo,d,h,mi,s)
    except ValueError:
        return None
    return None

def kind(o, f):
    if f not in o: return 'missing'
    x = o[f]
    if x is None: return 'null'
    if isinstance(x, bool): return 'other'
    if isinstance(x, str): return 'string'
    if isinstance(x, int): return 'int'
    if isinstance(x, float): return 'number'
    return 'other'

def decode_line(line, sales=True):
    text, ints, money = (SALE_TEXT, SALE_INT, SALE_MONEY) if sales else (MOV_TEXT, MOV_INT, ())
    try:
        o = json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)),
                       object_pairs_hook=lambda ps: (dict(ps) if len(set(k for k,_ in ps))==len(ps) else (_ for _ in ()).throw(ValueError('dup'))))
    except (ValueError, RecursionError):
        return 'malformed', None
    if not isinstance(o, dict): return 'malformed', None
    ks = {f: kind(o, f) for f in list(text)+list(ints)+list(money)}
    for f in text:
        if ks[f] not in ('string','missing','null'): return 'wrong_type', None
    for f in ints:
        if ks[f] not in ('int','missing','null'): return 'wrong_type', None
    for f in money:
        if ks[f] not in ('int','number','missing','null'): return 'wrong_type', None
    for f,(lo,hi) in ints.items():
        if ks[f]=='int' and not (lo <= o[f] <= hi): return 'out_of_range', None
    for f in money:
        if ks[f] in ('int','number'):
            c = float(o[f])*100.0
            if math.isinf(c) or abs(math.trunc(c)) > 999_999_999: return 'overflow', None
    t = parse_time(o.get('event_time') if ks['event_time']=='string' else '')
    if t is None: return 'bad_time', None
    row = {}
    for f in text: row[f] = o[f] if ks[f]=='string' else ''
    for f in ints: row[f] = o[f] if ks[f]=='int' else 0
    for f in money: row[f] = float(o[f]) if ks[f] in ('int','number') else 0.0
    row['_ts'] = t
    return None, row

def decode_messages(rows, sales=True):
    out = []
    for tp, off, sent, value in rows:
        if value is None: continue
        for i, line in enumerate(value.split('\n')):
            if WS.fullmatch(line): continue
            r, row = decode_line(line, sales)
            out.append((tp, off, i+1, r, row, line, sent))
    return out
